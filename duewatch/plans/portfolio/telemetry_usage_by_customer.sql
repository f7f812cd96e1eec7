-- Each customer's device use against the span of their reported months.
SELECT customer_id, min(device_timestamp_month) AS first_month,
       max(device_timestamp_month) AS last_month,
       coalesce(sum(days_with_data), 0) / greatest(last_month - first_month, 1) AS pct_times_used,
       coalesce(sum(total_time_interval_mins), 0) / greatest((last_month - first_month) * 1440, 1)
           AS normalized_time_usage,
       (greatest(last_month - first_month, 1) - coalesce(sum(days_with_data), 0))::BIGINT
           AS inactive_days,
       coalesce(stddev_samp(days_with_data), 0) AS std_days_with_data,
       avg(if(isnan(total_energy_consumption_kwh), NULL, total_energy_consumption_kwh))
           AS mean_energy
FROM device_telemetry
WHERE country = 'kenya' AND customer_id IS NOT NULL AND device_timestamp_month IS NOT NULL
GROUP BY customer_id
