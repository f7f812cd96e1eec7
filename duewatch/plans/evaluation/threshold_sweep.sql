-- Validation cases and defaults at or above each whole-percent bound.
WITH cases AS (SELECT * FROM $scored_outcomes WHERE dataset = 'validation')
SELECT pct::INT AS threshold_pct, count(customer_id) AS reached,
       count(*) FILTER (par30_next_month = 1) AS defaults_reached,
       defaults_reached / nullif(reached, 0) AS hit_rate,
       defaults_reached / (SELECT nullif(sum(par30_next_month), 0) FROM cases) AS capture_rate
FROM range(1, 100) bounds(pct)
LEFT JOIN cases ON par30_probability >= pct::DOUBLE / 100
GROUP BY pct
