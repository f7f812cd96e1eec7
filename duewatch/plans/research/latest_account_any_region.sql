-- Customers whose newest account record of all lies in the region.
SELECT customer_id, account_id, current_account_status, account_type, account_created_at
FROM accounts
WHERE customer_id IS NOT NULL
QUALIFY company_region = 'kenya' AND row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, account_id NULLS LAST, current_account_status NULLS LAST,
             account_type NULLS LAST, account_created_at NULLS LAST, phone_number NULLS LAST,
             company_region NULLS LAST) = 1
