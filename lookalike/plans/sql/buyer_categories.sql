-- uses: assigned_values
PIVOT (SELECT row_id AS enterprise_key, column_name, assigned FROM assigned_values WHERE population = 'buyers')
ON column_name IN (
    'be_abi_number', 'be_web_address_url', 'be_metro_micro_indicator', 'be_primary_sic_code', 'be_naics_code8',
    'be_location_employment_size_code', 'be_location_sales_volume_description', 'be_business_status_code',
    'be_public_private_code', 'be_asset_size_indicator', 'be_public_filing_indicator', 'be_yellow_page_code',
    'be_affluent_neighborhood_location_indicator', 'be_big_business_indicator', 'be_growing_shrinking_indicator',
    'be_high_income_executive_indicator', 'be_high_tech_business_indicator',
    'be_medium_business_entrepreneur_indicator', 'be_small_business_entrepreneur_indicator'
)
USING first(assigned)
