-- Labelled history rows with the split in which their month lies.
SELECT *,
       CASE WHEN month BETWEEN DATE '2023-01-01' AND DATE '2025-08-01' THEN 'train'
            WHEN month BETWEEN DATE '2025-09-01' AND DATE '2025-11-01' THEN 'validation'
            WHEN month BETWEEN DATE '2025-12-01' AND DATE '2026-02-01' THEN 'test'
            ELSE 'unused' END AS dataset
FROM $repayment_features
WHERE par30_next_month IS NOT NULL
