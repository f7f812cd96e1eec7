-- The test period's cases by falling risk, with running shares of cases and defaults.
SELECT customer_id, prediction_month, par30_probability, row_number() OVER w AS risk_rank,
       row_number() OVER w / count(*) OVER () AS cum_customers,
       (sum(par30_next_month) OVER w)::BIGINT AS cum_defaults,
       sum(par30_next_month) OVER w / nullif(sum(par30_next_month) OVER (), 0)
           AS cum_default_capture
FROM $scored_outcomes
WHERE dataset = 'test'
WINDOW w AS (ORDER BY par30_probability DESC, customer_id, prediction_month)
