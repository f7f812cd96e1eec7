-- Device use added up per customer and month.
SELECT customer_id, device_timestamp_month,
       coalesce(sum(days_with_data), 0)::BIGINT AS days_with_data,
       coalesce(sum(total_time_interval_mins), 0)::BIGINT AS total_time_interval_mins,
       coalesce(sum(total_energy_consumption_kwh)
                FILTER (NOT isnan(total_energy_consumption_kwh)), 0) AS total_energy_consumption_kwh
FROM device_telemetry
WHERE country = 'kenya' AND customer_id IS NOT NULL AND device_timestamp_month IS NOT NULL
GROUP BY customer_id, device_timestamp_month
