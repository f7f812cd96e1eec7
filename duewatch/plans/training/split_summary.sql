-- Size and class balance of each split.
SELECT dataset, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       sum(par30_next_month)::BIGINT AS positives,
       count(*) FILTER (list_count([$features]) = 13) AS complete_rows,
       min(month) AS first_month, max(month) AS last_month,
       0.75::DOUBLE * (row_count - positives) / nullif(positives, 0) AS positive_weight
FROM $split_rows
GROUP BY dataset
