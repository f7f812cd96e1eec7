-- Each customer's history as of each month end, as a history of its own with unchanged row numbers.
-- set instalments = history
SELECT {'customer': customer_id, 'as_of': as_of_month} AS customer_id, row_no AS place, month,
       status_then, expected_date, expected_amount, final_amount_paid, days_late, total_balance,
       total_payment_count, total_payment_amount, account_type
FROM $rewound_instalments
