-- Accounts by their PAR30 state in a due month and in their next one.
SELECT month, par30, par30_next_month, count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month, par30) AS share
FROM (SELECT *, lead(par30) OVER (PARTITION BY account_id ORDER BY month) AS par30_next_month
      FROM $account_months)
WHERE par30_next_month IS NOT NULL
GROUP BY month, par30, par30_next_month
