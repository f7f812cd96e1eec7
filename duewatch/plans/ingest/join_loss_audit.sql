-- Instalment rows by whether they reach the scoring history, and why not.
SELECT CASE WHEN c.customer_id IS NULL OR c.account_id IS NULL OR c.expected_date IS NULL
                THEN 'null_key'
            WHEN c.expected_date > last_day($as_of) THEN 'after_cutoff'
            WHEN known.customer_id IS NULL THEN 'unknown_customer'
            WHEN a.customer_id IS NULL THEN 'other_region'
            WHEN a.account_id IS DISTINCT FROM c.account_id THEN 'other_account'
            ELSE 'used' END AS outcome,
       count(*) AS row_count, count(DISTINCT c.customer_id) AS customers,
       coalesce(sum(c.expected_amount), 0)::DOUBLE AS expected_amount
FROM credit_history c
LEFT JOIN (SELECT DISTINCT customer_id FROM accounts) known ON known.customer_id = c.customer_id
LEFT JOIN $latest_account a ON a.customer_id = c.customer_id
GROUP BY outcome
