-- Missing values and spread of each feature in each split.
SELECT dataset, feature, count(*) AS row_count, count(*) - count(x) AS null_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value
FROM $split_rows UNPIVOT INCLUDE NULLS (x FOR feature IN ($features))
WHERE dataset <> 'unused'
GROUP BY dataset, feature
