-- The region's PAR30 rate and collection rate per due month.
SELECT date_trunc('month', expected_date)::DATE AS month, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (days_late >= 30) AS par30_customers,
       par30_customers / customers AS par30_rate,
       coalesce(sum(c.expected_amount), 0)::DOUBLE AS expected_amount,
       coalesce(sum(c.final_amount_paid), 0)::DOUBLE AS final_amount_paid,
       coalesce(sum(c.final_amount_paid), 0)::DOUBLE / nullif(sum(c.expected_amount), 0)::DOUBLE
           AS collection_rate
FROM (SELECT DISTINCT * FROM credit_history) c
WHERE country = 'kenya' AND customer_id IS NOT NULL AND expected_date <= last_day($as_of)
GROUP BY month
