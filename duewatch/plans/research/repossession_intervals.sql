-- From a repossessed account's creation, in business time, to its last repossession.
SELECT customer_id, account_id, repossessed_on,
       date_trunc('month', make_timestamp(epoch_us(account_created_at)) + INTERVAL 3 HOUR)::DATE
           AS start_month,
       date_trunc('month', repossessed_on)::DATE AS end_month
FROM $latest_account_any_region a
JOIN $last_repossession r USING (account_id)
