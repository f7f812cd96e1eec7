-- Studied customers with history and at least one eligible account record.
WITH active AS (
    SELECT customer_id, date_trunc('month', max(expected_date))::DATE AS month
    FROM $latest_account_any_region a
    JOIN credit_history c USING (customer_id, account_id)
    WHERE expected_date <= last_day($as_of)
    GROUP BY customer_id
)
SELECT customer_id, month, count(*) AS account_records,
       count(*) FILTER (account_type = 'PAYG' AND current_account_status
                        IN ('Arrears', 'Current', 'Pending Repossession')) AS eligible_records
FROM active JOIN accounts USING (customer_id)
GROUP BY customer_id, month
HAVING eligible_records > 0
