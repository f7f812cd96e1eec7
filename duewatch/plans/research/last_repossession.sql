-- Each account's latest repossession.
SELECT account_id, max(status_date) AS repossessed_on
FROM $clean_status_changes
WHERE lower(current_status) = 'repossession'
GROUP BY account_id
