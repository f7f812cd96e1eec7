-- Customer-months with more than one version of their payments or device use.
WITH payments AS (
    SELECT customer_id, payment_month AS month,
           count(DISTINCT (total_payment_count, total_payment_amount)) AS versions
    FROM monthly_payments WHERE country = 'kenya' GROUP BY ALL
), devices AS (
    SELECT customer_id, device_timestamp_month AS month,
           count(DISTINCT (days_with_data, total_time_interval_mins,
                           if(isnan(avg_time_interval_mins), NULL, avg_time_interval_mins),
                           if(isnan(avg_energy_consumption_kwh), NULL, avg_energy_consumption_kwh),
                           if(isnan(total_energy_consumption_kwh), NULL,
                              total_energy_consumption_kwh))) AS versions
    FROM device_telemetry WHERE country = 'kenya' GROUP BY ALL
)
SELECT customer_id, month, coalesce(p.versions, 0) AS payment_versions,
       coalesce(d.versions, 0) AS telemetry_versions,
       coalesce(p.versions, 1) * coalesce(d.versions, 1) AS fan_out
FROM payments p FULL JOIN devices d USING (customer_id, month)
WHERE customer_id IS NOT NULL AND month IS NOT NULL AND fan_out > 1
