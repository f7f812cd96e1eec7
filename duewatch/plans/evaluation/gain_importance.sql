-- The twenty features with the highest mean split gain.
SELECT feature, count(*) AS splits, avg(n.gain) AS gain,
       (row_number() OVER (ORDER BY avg(n.gain) DESC, feature))::INT AS gain_rank
FROM (SELECT unnest(nodes, recursive := true) FROM model_trees) n
WHERE feature IS NOT NULL
GROUP BY feature
QUALIFY gain_rank <= 20
