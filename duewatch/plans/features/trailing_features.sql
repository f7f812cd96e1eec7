-- A panel's rows in order, with indicators, the 13 features and the label.
-- set panel = (SELECT * FROM $credit_panel WHERE month IS NOT NULL)
-- set undefined_ratio = 0
-- set unpaid_is_partial = false
-- set known_order = customer_id,
WITH marked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY $known_order expected_date NULLS LAST, expected_amount NULLS LAST,
                        final_amount_paid NULLS LAST, days_late NULLS LAST,
                        total_balance NULLS LAST, total_payment_count NULLS LAST,
                        total_payment_amount NULLS LAST, account_type NULLS LAST) AS row_no,
           count(*) OVER (PARTITION BY customer_id) AS history_length,
           (final_amount_paid = 0 IS TRUE)::INT AS missed_payment,
           ((final_amount_paid < expected_amount
             AND ($unpaid_is_partial OR final_amount_paid <> 0)) IS TRUE)::INT AS partial_payment,
           CASE WHEN expected_amount <> 0 THEN final_amount_paid / expected_amount
                ELSE $undefined_ratio END AS payment_ratio,
           expected_amount - final_amount_paid AS payment_gap,
           (days_late >= 30 IS TRUE)::INT AS par30
    FROM $panel
)
SELECT *,
       lag(payment_ratio) OVER w AS payment_ratio_1m,
       if(count(payment_ratio) OVER w3 = 3, avg(payment_ratio) OVER w3, NULL)
           AS avg_payment_ratio_3m,
       if(count(payment_ratio) OVER w6 = 6, avg(payment_ratio) OVER w6, NULL)
           AS avg_payment_ratio_6m,
       if(row_no > 3, sum(missed_payment) OVER w3, NULL)::DOUBLE AS missed_payments_3m,
       if(row_no > 6, sum(missed_payment) OVER w6, NULL)::DOUBLE AS missed_payments_6m,
       if(row_no > 3, sum(partial_payment) OVER w3, NULL)::DOUBLE AS partial_payments_3m,
       if(count(payment_gap) OVER w3 = 3, avg(payment_gap) OVER w3, NULL) AS avg_gap_3m,
       if(count(total_balance) OVER w3 = 3, avg(total_balance) OVER w3, NULL) AS avg_balance_3m,
       if(count(total_payment_count) OVER w3 = 3, sum(total_payment_count) OVER w3, NULL)::DOUBLE
           AS payment_count_3m,
       if(count(total_payment_amount) OVER w3 = 3, sum(total_payment_amount) OVER w3, NULL)
           AS payment_amount_3m,
       (lag(days_late) OVER w)::DOUBLE AS days_late_last_month,
       if(count(days_late) OVER w3 = 3, max(days_late) OVER w3, NULL)::DOUBLE AS max_days_late_3m,
       if(count(days_late) OVER w6 = 6, max(days_late) OVER w6, NULL)::DOUBLE AS max_days_late_6m,
       lead(par30) OVER w AS par30_next_month
FROM marked
WINDOW w AS (PARTITION BY customer_id ORDER BY row_no),
       w3 AS (PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
