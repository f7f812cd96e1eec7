-- The monthly batch's row for each requested customer, where there is one.
SELECT r.customer_id, p.customer_id IS NOT NULL AS found, p.* EXCLUDE (customer_id)
FROM $requested_customers r
LEFT JOIN $monthly_scoring_batch p ON p.customer_id = r.customer_id
