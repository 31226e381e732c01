-- uses: contact_cleanup, enterprise_primary_account
SELECT if(regexp_full_match(mailing_country, '[A-Z]{3}'), mailing_country, 'OTHER') AS country,
    if(regexp_full_match(mailing_state, '[A-Z]{2}'), mailing_state, 'OTHER') AS state,
    count(*) AS enterprises, count(DISTINCT customer_key) AS accounts,
    count(*) FILTER (customer_phone <> 'Not Available') AS with_phone
FROM enterprise_primary_account JOIN contact_cleanup USING (customer_key)
WHERE enterprise_key IN (SELECT enterprise_key FROM prospects WHERE customer_group = 'AF')
GROUP BY ALL
