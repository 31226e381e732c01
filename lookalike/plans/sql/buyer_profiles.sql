-- uses: profiles
SELECT enterprise_key, buyer_row, source_system, source_system_id, customer_key, attribute_row,
    be_company_name, be_primary_sic_code, be_naics_code8, be_location_employees
FROM profiles
