-- Every instalment with its repayment indicators.
SELECT customer_id, account_id, expected_date,
       date_trunc('month', expected_date)::DATE AS month,
       (final_amount_paid = 0 IS TRUE)::INT AS missed_payment,
       ((final_amount_paid <> 0 AND final_amount_paid < expected_amount) IS TRUE)::INT
           AS partial_payment,
       (days_late >= 30 IS TRUE)::INT AS par30,
       CASE WHEN expected_amount <> 0 THEN final_amount_paid::DOUBLE / expected_amount::DOUBLE
            ELSE 0 END AS payment_ratio,
       expected_amount::DOUBLE - final_amount_paid::DOUBLE AS payment_gap,
       (final_paid_date - expected_date)::INT AS days_past_due,
       CASE WHEN total_balance > 0 THEN 'Yes' ELSE 'No' END AS late_payment
FROM credit_history
