-- Both versions of every account with standard names, addresses and phones.
-- uses: account_versions, state_codes
WITH prepared AS (
    SELECT a.*,
        array_to_string(list_transform(
            regexp_extract_all(COLUMNS('^(customer_name|mailing_address|mailing_city)$'), '\pL+|\PL+'),
            lambda run: if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)
        ), '') AS "titled_\1",
        coalesce(state_code, nullif(mailing_state, '')) AS state,
        coalesce(mailing_country, '') = '' AND coalesce(state, '') IN (SELECT state_code FROM state_codes) AS inferred,
        regexp_replace(customer_phone, '[^0-9]', '', 'g') AS digits,
        coalesce(nullif(ltrim(digits[:-2], '0'), ''), '0') AS head
    FROM account_versions a LEFT JOIN state_codes ON state_name = mailing_state
)
SELECT version, last_change_seq, customer_key, source_system, source_system_id,
    if(customer_name = '', '', titled_customer_name) AS customer_name,
    if(length(digits) >= 10, reverse(array_to_string(regexp_extract_all(reverse(head), '.{1,3}'), '-')) || digits[-1],
        'Not Available') AS customer_phone,
    nullif(titled_mailing_address, '') AS mailing_address,
    nullif(mailing_address2, '') AS mailing_address2,
    nullif(titled_mailing_city, '') AS mailing_city,
    state AS mailing_state,
    CASE mailing_country WHEN 'United States' THEN 'USA' WHEN 'Canada' THEN 'CAN' WHEN 'Bahamas' THEN 'BHS'
        ELSE if(inferred, 'USA', nullif(mailing_country, ''))
    END AS mailing_country,
    nullif(string_split(mailing_postal_code, '-')[1], '') AS zip_code,
    string_split(mailing_postal_code, '-')[2] AS zip4,
    inferred AS country_inferred,
    concat(p.mailing_address, p.mailing_address2, p.mailing_city, p.mailing_state, p.customer_phone) <> '' AS reachable
FROM prepared p
