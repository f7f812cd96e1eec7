-- Each customer's newest account record within the region.
SELECT customer_id, account_id, current_account_status, account_type, account_created_at,
       phone_number
FROM accounts
WHERE customer_id IS NOT NULL AND company_region = 'kenya'
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, account_id NULLS LAST, current_account_status NULLS LAST,
             account_type NULLS LAST, account_created_at NULLS LAST, phone_number NULLS LAST) = 1
