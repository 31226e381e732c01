-- uses: standard_accounts
SELECT source_system, mailing_state, count(*) AS accounts,
    count(*) FILTER (NOT reachable) AS uncontactable,
    count(*) FILTER (customer_phone = 'Not Available') AS no_phone,
    count(*) FILTER (length(digits) NOT IN (0, 10) AND NOT (length(digits) = 11 AND digits[1] = '1')) AS odd_phone,
    count(*) FILTER (regexp_full_match(zip_code, '[0-9]{5}') IS NOT TRUE) AS no_zip5,
    count(*) FILTER (country_inferred) AS country_inferred
FROM (SELECT *, regexp_replace(customer_phone, '[^0-9]', '', 'g') AS digits FROM standard_accounts)
WHERE version = 'before'
GROUP BY ALL
