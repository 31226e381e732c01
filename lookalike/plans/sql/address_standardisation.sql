-- uses: standard_accounts
SELECT customer_key, customer_name, COLUMNS('^(mailing_|zip)'), country_inferred
FROM standard_accounts
WHERE version = 'before'
