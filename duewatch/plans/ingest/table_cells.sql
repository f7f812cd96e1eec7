-- Every cell of the three activity tables as text, with its column's type.
WITH credit AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS "\0"
                FROM credit_history),
     payments AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS "\0"
                  FROM monthly_payments),
     devices AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS "\0"
                 FROM device_telemetry)
SELECT 'credit_history' AS source_table, *
FROM credit UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'monthly_payments', * FROM payments UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'device_telemetry', * FROM devices UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
