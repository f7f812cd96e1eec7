-- Device readings, less those outside a fully known possession interval.
SELECT customer_id, account_id, device_timestamp_month, days_with_data, total_time_interval_mins,
       if(isnan(total_energy_consumption_kwh), NULL, total_energy_consumption_kwh)
           AS total_energy_consumption_kwh
FROM device_telemetry t
LEFT JOIN $repossession_intervals i USING (customer_id)
WHERE country = 'kenya'
  AND (start_month IS NULL OR end_month IS NULL
       OR device_timestamp_month BETWEEN start_month AND end_month)
