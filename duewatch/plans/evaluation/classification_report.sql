-- Precision, recall and F1 per class, with accuracy and both averages.
WITH counts AS (
    SELECT dataset, label, count(*) FILTER (par30_next_month = label) AS support,
           count(*) FILTER (predicted_class = label) AS predicted,
           count(*) FILTER (predicted_class = label AND par30_next_month = label) AS hits
    FROM $scored_outcomes, (VALUES (0), (1)) classes(label)
    WHERE dataset <> 'train'
    GROUP BY dataset, label
), per_class AS (
    SELECT *, if(predicted > 0, hits / predicted, 0) AS p, if(support > 0, hits / support, 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f
    FROM counts
)
SELECT dataset, label::VARCHAR AS report_line, p AS precision_value, r AS recall_value,
       f AS f1_value, support
FROM per_class
UNION ALL
SELECT dataset, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM per_class GROUP BY dataset
UNION ALL
SELECT dataset, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM per_class GROUP BY dataset
UNION ALL
SELECT dataset, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
       sum(hits) / sum(support), sum(support)::BIGINT
FROM per_class GROUP BY dataset
