-- The most recent segment of each requested customer.
SELECT r.customer_id, s.customer_id IS NOT NULL AS found, s.risk_segment
FROM $requested_customers r
LEFT JOIN $stored_segments s ON s.customer_id = r.customer_id
