-- Rows and customers per landed source and month.
SELECT source_table, coalesce(strftime(day, '%Y-%m'), 'none') AS period, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers
FROM (SELECT 'credit_history' AS source_table, expected_date AS day, customer_id FROM credit_history
      UNION ALL
      SELECT 'accounts', NULL, customer_id FROM accounts WHERE company_region = 'kenya'
      UNION ALL
      SELECT 'monthly_payments', payment_month, customer_id
      FROM monthly_payments WHERE country = 'kenya'
      UNION ALL
      SELECT 'device_telemetry', device_timestamp_month, customer_id
      FROM device_telemetry WHERE country = 'kenya')
GROUP BY ALL
