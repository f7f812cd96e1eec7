-- The scorecards of issued and backfilled scores on the test cases that have both.
-- set group = scores
-- set labelled_scores = rivals
WITH paired AS (
    SELECT par30_next_month, o.par30_probability AS issued, b.par30_probability AS saved_model
    FROM $scored_outcomes o
    JOIN $scoring_backfill b USING (customer_id, prediction_month)
    WHERE dataset = 'test'
), rivals AS (
    SELECT * FROM paired UNPIVOT (par30_probability FOR scores IN (issued, saved_model))
)
SELECT * FROM $scorecard
