-- All instalment rows as they stood at six month ends.
SELECT as_of_month, customer_id, account_id, expected_date, final_amount_paid, total_balance,
       days_late, status_then
FROM $rewound_instalments
