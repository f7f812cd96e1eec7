-- Test cases by contacted or not and defaulted or not, per month and overall.
SELECT coalesce(month_text, 'all') AS period, quadrant, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, strftime(prediction_month, '%Y-%m') AS month_text,
             if(par30_next_month = 1,
                if(risk_segment = 'Low', 'defaults_missed', 'defaults_reached'),
                if(risk_segment = 'Low', 'non_defaults', 'non_defaults_reached')) AS quadrant
      FROM $scored_outcomes
      WHERE dataset = 'test')
GROUP BY GROUPING SETS ((month_text, quadrant), (quadrant))
