-- uses: links
SELECT d.customer_key, link_row, f.row_ord AS attribute_row, l.enterprise_key, customer_name,
    d.customer_phone AS customer_phone_x, f.customer_phone AS customer_phone_y,
    be_company_name, be_primary_sic_code, be_location_employees
FROM dim_customer d
LEFT JOIN links l ON l.customer_key = d.customer_key
LEFT JOIN firmographics f ON f.enterprise_key = l.enterprise_key
