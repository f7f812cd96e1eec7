-- Size, mean score, rank-sum AUC and capture rate of each group of labelled scores.
SELECT $group, count(*) AS row_count, sum(par30_next_month)::BIGINT AS positives,
       avg(par30_probability) AS avg_probability,
       (sum(mean_rank * par30_next_month) - positives * (positives + 1) / 2)
           / nullif(positives * (row_count - positives), 0) AS auc,
       count(*) FILTER (par30_next_month = 1 AND par30_probability >= 0.3) / nullif(positives, 0)
           AS capture_rate
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
      FROM $labelled_scores
      WINDOW by_score AS (PARTITION BY $group ORDER BY par30_probability))
GROUP BY $group
