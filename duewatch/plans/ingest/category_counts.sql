-- The values of each category column, ranked by frequency.
WITH cells AS (
    SELECT 'accounts' AS source_table, column_name, category
    FROM accounts UNPIVOT (
        category FOR column_name IN (current_account_status, account_type, company_region))
    UNION ALL
    SELECT 'credit_history', column_name, category
    FROM credit_history UNPIVOT (
        category FOR column_name IN (country, account_type, installment_type))
    UNION ALL
    SELECT 'status_changes', 'current_status', current_status
    FROM status_changes WHERE current_status IS NOT NULL
)
SELECT source_table, column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY source_table, column_name
                           ORDER BY count(*) DESC, category))::INT AS frequency_rank
FROM cells
GROUP BY source_table, column_name, category
