-- ROC AUC per period by the rank-sum formula, with tied scores at their mean rank.
SELECT dataset, sum(par30_next_month)::BIGINT AS positives, count(*) - positives AS negatives,
       (sum(mean_rank * par30_next_month) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
      FROM $scored_outcomes
      WINDOW w AS (PARTITION BY dataset ORDER BY par30_probability))
GROUP BY dataset
