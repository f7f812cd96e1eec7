-- Per column, whether cleaning keeps it and how many values it nulls and leaves.
WITH all_columns AS (
    SELECT 'credit_history' AS source_table, column_name FROM (DESCRIBE credit_history)
    UNION ALL SELECT 'monthly_payments', column_name FROM (DESCRIBE monthly_payments)
    UNION ALL SELECT 'device_telemetry', column_name FROM (DESCRIBE device_telemetry)
), cells AS (
    SELECT *, cell.type = 'DOUBLE' AND cell.text IN ('nan', '-nan') AS is_nan FROM $table_cells
)
SELECT source_table, column_name, count(cell.text) FILTER (NOT is_nan) > 0 AS kept,
       count(*) FILTER (is_nan OR cell.text = '') AS nulled_values,
       count(cell.text) - nulled_values AS filled_values
FROM all_columns LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name
