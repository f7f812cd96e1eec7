-- The saved model's scorecard per month of labelled history.
-- set group = month
-- set labelled_scores = (SELECT * FROM $scored_history WHERE par30_next_month IS NOT NULL)
SELECT * FROM $scorecard
