-- The score of the last row of each history that was taken back to a month end.
-- set panel = $rewound_histories
-- set known_order = place,
-- set rows_to_score = (FROM $trailing_features WHERE row_no = history_length)
SELECT customer_id.customer AS customer_id, customer_id.as_of AS as_of_month, row_no, status_then,
       par30_probability
FROM $scored_history
WHERE month = customer_id.as_of
