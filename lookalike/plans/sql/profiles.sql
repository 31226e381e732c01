-- Each buying enterprise with all its attributes.
-- uses: padded_buyers, links
SELECT l.enterprise_key, b.row_ord AS buyer_row, d.source_system, d.source_system_id, d.customer_key,
    f.row_ord AS attribute_row,
    f.* EXCLUDE (row_ord, enterprise_key, customer_phone) REPLACE (
        coalesce(left(regexp_extract(be_primary_sic_code, '^[^.]*'), 4), 'nan') AS be_primary_sic_code,
        coalesce(left(regexp_extract(be_naics_code8, '^[^.]*'), 6), 'nan') AS be_naics_code8
    )
FROM padded_buyers b
JOIN dim_customer d ON d.source_system = b.source_system AND d.source_system_id = b.padded_id
LEFT JOIN links l ON l.customer_key = d.customer_key
LEFT JOIN firmographics f ON f.enterprise_key = l.enterprise_key
QUALIFY row_number() OVER (PARTITION BY l.enterprise_key ORDER BY b.row_ord, d.customer_key, link_row, f.row_ord) = 1
