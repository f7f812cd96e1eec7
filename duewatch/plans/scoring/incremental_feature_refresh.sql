-- A full refresh, marking the customers who have late rows.
WITH stored AS MATERIALIZED (SELECT * FROM $feature_store_refresh),
     loads AS (SELECT customer_id, sync_timestamp FROM credit_history
               UNION ALL SELECT customer_id, sync_timestamp FROM monthly_payments
               UNION ALL SELECT customer_id, sync_timestamp FROM device_telemetry)
SELECT *,
       customer_id IN (SELECT customer_id FROM loads WHERE sync_timestamp >= TIMESTAMP '2026-05-07')
           IS TRUE AS refreshed
FROM stored
