-- Customers per source, and how many of them each other source has.
WITH members AS (
    SELECT * FROM (SELECT 'accounts' AS name, customer_id FROM accounts
                   UNION SELECT 'credit_history', customer_id FROM credit_history
                   UNION SELECT 'monthly_payments', customer_id FROM monthly_payments
                   UNION SELECT 'device_telemetry', customer_id FROM device_telemetry
                   UNION SELECT 'cds', customer_id FROM $requested_customers)
    WHERE customer_id IS NOT NULL
), names AS (
    SELECT unnest(['accounts', 'credit_history', 'monthly_payments', 'device_telemetry', 'cds'])
               AS name
)
SELECT s.name AS source_table, o.name AS other_table, count(own.customer_id) AS customers,
       count(shared.customer_id) AS shared_customers,
       customers - shared_customers AS missing_customers
FROM names s
JOIN names o ON true
LEFT JOIN members own ON own.name = s.name
LEFT JOIN members shared ON shared.name = o.name AND shared.customer_id = own.customer_id
GROUP BY s.name, o.name
