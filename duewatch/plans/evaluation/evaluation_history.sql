-- Train and validation errors by the number of trees used.
-- set rows_to_score = (SELECT * FROM $split_rows WHERE dataset IN ('train', 'validation'))
WITH steps AS (
    SELECT customer_id, row_no, dataset, par30_next_month, unnest(leaves) AS leaf_value,
           generate_subscripts(leaves, 1)::INT AS boost_round
    FROM $scored_history
)
SELECT dataset, boost_round, count(*) FILTER (predicted <> par30_next_month) AS errors,
       errors / count(*) AS error_rate
FROM (SELECT *, (sum(leaf_value) OVER (PARTITION BY customer_id, row_no ORDER BY boost_round)
                 > 0)::INT AS predicted
      FROM steps)
GROUP BY dataset, boost_round
