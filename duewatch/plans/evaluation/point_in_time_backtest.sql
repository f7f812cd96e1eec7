-- Past months scored on what was known then, beside the scores on today's data.
WITH history AS MATERIALIZED (FROM $scored_history)
SELECT as_of_month, customer_id, row_no, status_then, r.par30_probability,
       h.par30_probability AS hindsight_probability, par30_next_month
FROM $rewound_scores r
JOIN history h USING (customer_id, row_no)
JOIN $latest_account a USING (customer_id)
WHERE a.account_type = 'PAYG'
  AND status_then IN ('Advance', 'Current', 'Arrears', 'Pending Repossession')
