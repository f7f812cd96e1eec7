-- The region's monthly payments with the customer's newest account.
SELECT customer_id, account_id, payment_month, total_payment_count,
       total_payment_amount::DOUBLE AS total_payment_amount
FROM monthly_payments p
JOIN $latest_account_any_region a USING (customer_id)
WHERE country = 'kenya'
