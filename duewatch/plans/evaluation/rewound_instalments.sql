-- Instalments once for each month end by which they were due, as they stood then.
-- set instalments = credit_history
WITH months AS (
    SELECT first_day::DATE AS as_of_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2025-09-01', DATE '2026-02-01', INTERVAL 1 MONTH) days(first_day)),
later AS (
    SELECT as_of_month, p.account_id, s.expected_date, p.amount_paid
    FROM (SELECT DISTINCT * FROM instalment_payments) p
    JOIN instalment_schedules s USING (schedule_id)
    JOIN months ON p.paid_date > month_end),
statuses AS (
    SELECT as_of_month, account_id, current_status AS status_then
    FROM $clean_status_changes JOIN months ON status_date <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY as_of_month, account_id
        ORDER BY status_date DESC, current_status NULLS LAST) = 1)
SELECT m.as_of_month, s.status_then, c.* REPLACE (
    (c.final_amount_paid::DECIMAL(14, 2) - (
        SELECT coalesce(sum(amount_paid), 0) FROM later l
        WHERE l.as_of_month = m.as_of_month AND l.account_id = c.account_id
          AND l.expected_date = c.expected_date))::DOUBLE AS final_amount_paid,
    (c.total_balance::DECIMAL(14, 2) + (
        SELECT coalesce(sum(amount_paid), 0) FROM later l
        WHERE l.as_of_month = m.as_of_month AND l.account_id = c.account_id
          AND l.expected_date <= c.expected_date))::DOUBLE AS total_balance,
    if(c.days_late > month_end - c.expected_date, month_end - c.expected_date, c.days_late)
        AS days_late)
FROM $instalments c
JOIN months m ON c.expected_date <= month_end
LEFT JOIN statuses s ON s.as_of_month = m.as_of_month AND s.account_id = c.account_id
