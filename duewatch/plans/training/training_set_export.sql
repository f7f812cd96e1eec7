-- The three splits, with training defaults weighted up.
SELECT customer_id, row_no, month, dataset, $features, par30_next_month,
       CASE WHEN dataset = 'train' AND par30_next_month = 1
            THEN 0.75::DOUBLE * sum(1 - par30_next_month) OVER (PARTITION BY dataset)
                 / sum(par30_next_month) OVER (PARTITION BY dataset)
            ELSE 1 END AS weight
FROM $split_rows
WHERE dataset <> 'unused'
