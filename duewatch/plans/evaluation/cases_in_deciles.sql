-- Each case with the number of decile edges below its score, plus one.
WITH cases AS (SELECT * FROM $scored_outcomes),
     sorted AS (SELECT list(par30_probability ORDER BY par30_probability) AS scores FROM cases),
     edges AS (SELECT scores[(len(scores) - 1) * k // 10 + 1] AS edge
               FROM sorted, range(1, 10) r(k))
SELECT *, (SELECT 1 + count(*) FROM edges WHERE edge < par30_probability)::INT AS risk_decile
FROM cases
