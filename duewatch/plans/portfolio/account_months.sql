-- Whether each account was PAR30 in each of its due months.
SELECT account_id, date_trunc('month', expected_date)::DATE AS month,
       max((days_late >= 30 IS TRUE)::INT) AS par30
FROM credit_history
WHERE account_id IS NOT NULL AND expected_date <= last_day($as_of)
GROUP BY account_id, month
