-- The distinct well-formed ids in the request list.
SELECT DISTINCT try_cast(trim(customerid, ' ') AS BIGINT) AS customer_id
FROM cds
WHERE regexp_full_match(trim(customerid, ' '), '[0-9]{1,18}')
