-- History rows with the saved model's score, found by walking every row down every tree.
-- set rows_to_score = $trailing_features
WITH RECURSIVE
    subjects AS MATERIALIZED (SELECT * FROM $rows_to_score),
    feature_values AS MATERIALIZED (
        UNPIVOT (SELECT customer_id, row_no, $features FROM subjects)
        ON $features INTO NAME feature VALUE feature_value),
    nodes AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
    walk AS (
        SELECT s.customer_id, s.row_no, n.* FROM subjects s, nodes n WHERE n.node_id = 0
        UNION ALL
        SELECT w.customer_id, w.row_no, n.*
        FROM walk w
        LEFT JOIN feature_values v USING (customer_id, row_no, feature)
        JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id =
            if(coalesce(v.feature_value < w.threshold, w.missing_left), w.left_id, w.right_id)),
    margins AS (
        SELECT customer_id, row_no, list(leaf_value ORDER BY tree_id) AS leaves,
               list_sum(leaves) AS margin, 1 / (1 + exp(-margin)) AS par30_probability
        FROM walk
        WHERE feature IS NULL
        GROUP BY customer_id, row_no)
SELECT *, $segment AS risk_segment
FROM subjects JOIN margins USING (customer_id, row_no)
