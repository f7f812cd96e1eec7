-- Status events with a numeric account id, marked where they mean default.
SELECT try_cast(trim(account_id, ' ') AS BIGINT) AS account_id, current_status, status_date,
       (lower(current_status) IN ('repossession', 'rejected', 'write off', 'pending repossession',
                                  'refunded', 'arrears') IS TRUE)::INT AS account_status_in_default
FROM status_changes s
WHERE regexp_full_match(trim(s.account_id, ' '), '[0-9]{1,18}')
