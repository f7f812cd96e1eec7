-- Each later month's population stability index against the training period's deciles.
WITH scores AS (
    SELECT prediction_month, par30_probability AS score,
           prediction_month < DATE '2025-10-01' AS is_baseline
    FROM $final_predictions
    WHERE risk_segment IS NOT NULL AND prediction_month >= DATE '2023-02-01'
), edges AS (
    SELECT sorted[(len(sorted) - 1) * k // 10 + 1] AS edge
    FROM (SELECT list(score ORDER BY score) AS sorted FROM scores WHERE is_baseline),
         range(1, 10) r(k)
), placed AS (
    SELECT *, ((SELECT count(*) FROM edges WHERE edge < score) = bin)::INT AS is_in_bin
    FROM scores, range(10) bins(bin)
), baseline AS (
    SELECT bin, greatest(avg(is_in_bin), 0.0001) AS b FROM placed WHERE is_baseline GROUP BY bin
), monthly AS (
    SELECT prediction_month, bin, count(*) AS customers, avg(score) AS avg_probability,
           greatest(avg(is_in_bin), 0.0001) AS a
    FROM placed WHERE NOT is_baseline GROUP BY prediction_month, bin
)
SELECT prediction_month, max(customers) AS customers, max(avg_probability) AS avg_probability,
       sum((a - b) * ln(a / b)) AS psi
FROM monthly JOIN baseline USING (bin)
GROUP BY prediction_month
