-- The primary keys that the archive holds more than once.
SELECT customer_id, prediction_month, count(*) AS row_count, count(DISTINCT created_at) AS versions,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM score_archive
GROUP BY customer_id, prediction_month
HAVING count(*) > 1
