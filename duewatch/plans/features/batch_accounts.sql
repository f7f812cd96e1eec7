-- The latest accounts that the monthly batch scores.
SELECT *
FROM $latest_account
WHERE account_type = 'PAYG'
  AND current_account_status IN ('Advance', 'Current', 'Arrears', 'Pending Repossession')
