-- Requested customers' history with indicators and features.
-- set panel = $enquiry_panel
-- set undefined_ratio = NULL
-- set unpaid_is_partial = true
SELECT customer_id, row_no, account_id, month, expected_date, expected_amount, final_amount_paid,
       days_late, total_balance, total_payment_count, total_payment_amount, missed_payment,
       partial_payment, payment_ratio, payment_gap, par30, $features
FROM $trailing_features
