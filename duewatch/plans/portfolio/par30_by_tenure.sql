-- Per cohort and tenure, the accounts that had been PAR30 by then.
WITH months AS (SELECT * FROM $account_months),
     starts AS (SELECT account_id, min(month) AS cohort_month,
                       min(month) FILTER (par30 = 1) AS first_late
                FROM months GROUP BY account_id),
     cells AS (SELECT DISTINCT cohort_month, month FROM months JOIN starts USING (account_id))
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS tenure_months,
       count(*) AS cohort_accounts, count(*) FILTER (first_late <= month) AS ever_par30,
       ever_par30 / cohort_accounts AS ever_par30_rate
FROM cells JOIN starts USING (cohort_month)
GROUP BY cohort_month, month
