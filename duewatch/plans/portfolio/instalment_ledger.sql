-- Each payment with its schedule entry and the credit rows of the month it was due in.
SELECT p.payment_id, p.account_id, p.schedule_id, p.amount_paid::DOUBLE AS amount_paid, p.paid_date,
       s.customer_id, s.expected_amount::DOUBLE AS expected_amount, s.expected_date,
       (p.paid_date - s.expected_date)::INT AS days_past_due,
       count(c.customer_id) AS credit_rows, sum(c.amount_due)::DOUBLE AS credit_amount_due,
       max(c.days_late) AS credit_max_days_late
FROM (SELECT DISTINCT * FROM instalment_payments) p
LEFT JOIN instalment_schedules s ON s.schedule_id = p.schedule_id
LEFT JOIN credit_history c ON c.customer_id = s.customer_id
      AND date_trunc('month', c.expected_date) = date_trunc('month', s.expected_date)
GROUP BY ALL
