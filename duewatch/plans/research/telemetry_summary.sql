-- Device use per repossessed account and month, whose span counts as one day and one minute.
SELECT customer_id, account_id, device_timestamp_month,
       round_even(stddev_samp(days_with_data) * 100, 0) / 100 AS std_days_with_data,
       round_even(avg(total_energy_consumption_kwh) * 100, 0) / 100 AS mean_energy,
       coalesce(sum(days_with_data), 0)::DOUBLE AS pct_times_used,
       coalesce(sum(total_time_interval_mins), 0)::DOUBLE AS normalized_time_usage,
       (1 - coalesce(sum(days_with_data), 0))::BIGINT AS inactive_days
FROM $active_telemetry
WHERE account_id IS NOT NULL AND device_timestamp_month IS NOT NULL
GROUP BY customer_id, account_id, device_timestamp_month
