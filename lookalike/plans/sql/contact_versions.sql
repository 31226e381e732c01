-- The clean contacts before and after the change feed.
-- uses: standard_accounts
SELECT customer_key, coalesce(COLUMNS('^(source_|customer_name|customer_phone|mailing_|zip)'), 'Not Available'),
    last_change_seq, version
FROM standard_accounts
WHERE reachable
