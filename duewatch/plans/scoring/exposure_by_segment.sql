-- Next month's unsettled instalments of the batch's customers, added up by risk segment.
WITH newest AS (
    SELECT *
    FROM credit_history
    WHERE date_trunc('month', expected_date) = $as_of + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, account_id, expected_date
        ORDER BY sync_timestamp DESC NULLS LAST, expected_amount DESC NULLS LAST,
                 final_amount_paid DESC NULLS LAST, final_paid_date DESC NULLS LAST) = 1),
instalments AS (
    SELECT customer_id,
           greatest(expected_amount - if(final_paid_date < $as_of + INTERVAL 1 MONTH,
                                         coalesce(final_amount_paid, 0), 0), 0) AS owed
    FROM newest
)
SELECT risk_segment, count(DISTINCT customer_id) AS customers,
       coalesce(sum(owed), 0)::DOUBLE AS amount_due,
       coalesce(sum(owed::DOUBLE * par30_probability), 0) AS weighted_amount_due
FROM $monthly_scoring_batch p
LEFT JOIN instalments USING (customer_id)
GROUP BY risk_segment
