-- uses: standard_accounts
SELECT customer_key,
    regexp_replace(trim(d.customer_phone, E' \t\r\n'), '[^A-Za-z0-9\n.]', '', 'g') AS scrubbed,
    s.customer_phone AS formatted
FROM dim_customer d JOIN standard_accounts s USING (customer_key)
WHERE version = 'before'
