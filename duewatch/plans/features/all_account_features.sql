-- Trailing features over all of a customer's accounts together.
WITH numbered AS (
    SELECT *,
           if(expected_amount <> 0, final_amount_paid::DOUBLE / expected_amount::DOUBLE, 0)
               AS ratio,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY expected_date, account_id NULLS LAST, expected_amount NULLS LAST,
                        final_amount_paid NULLS LAST, days_late NULLS LAST) AS row_no
    FROM (SELECT DISTINCT customer_id, expected_date, account_id, expected_amount,
                          final_amount_paid, days_late
          FROM credit_history
          WHERE customer_id IS NOT NULL AND expected_date <= last_day($as_of))
)
SELECT customer_id, row_no, account_id, expected_date,
       if(count(ratio) OVER w3 = 3, avg(ratio) OVER w3, NULL) AS avg_payment_ratio_3m,
       if(row_no > 6, count(*) FILTER (final_amount_paid = 0) OVER w6, NULL) AS missed_payments_6m,
       if(count(days_late) OVER w6 = 6, max(days_late) OVER w6, NULL) AS max_days_late_6m,
       lag(days_late) OVER w AS days_late_last_month,
       count(*) OVER (PARTITION BY customer_id) AS months_active,
       lead((days_late >= 30 IS TRUE)::INT) OVER w AS par30_next_month
FROM numbered
WINDOW w AS (PARTITION BY customer_id ORDER BY row_no),
       w3 AS (PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
