-- Each category's place, prefix, type, and the percentage below which values take the other label.
SELECT *,
    if(place = 7, 2, percent) AS market_percent,
    if(place = 7, 'other_employment_size_codes', other) AS market_other
FROM (VALUES
    (1, 'be_abi_number', 'abi_', true, 1, 'other_abi_busiinesses'),
    (2, 'be_web_address_url', 'web_address_', false, 1, 'other_url_sites'),
    (3, 'be_metro_micro_indicator', 'metro_ind_', true, 0, NULL),
    (4, 'be_primary_sic_code', 'sic_codes_', false, 1, 'other_sic_codes'),
    (5, 'be_naics_code8', 'naics_codes_', false, 1, 'other_naics_codes'),
    (6, 'be_location_employment_size_code', 'employment_size_codes_', false, 1, 'other_employment_size_codes'),
    (7, 'be_location_sales_volume_description', 'sales_vol_desc_', false, 0, NULL),
    (8, 'be_business_status_code', 'business_status_', true, 1, 'other_business_status_codes'),
    (9, 'be_public_private_code', 'public_private_', true, 10, 'other_private_public_codes'),
    (10, 'be_asset_size_indicator', 'asset_size_', true, 10, 'other_low_asset_size_codes'),
    (11, 'be_public_filing_indicator', 'public_filing_', false, 0, NULL),
    (12, 'be_yellow_page_code', 'yellow_page_', true, 10, 'other_yellow_page_codes'),
    (13, 'be_affluent_neighborhood_location_indicator', 'affluent_neighborhood_', false, 0, NULL),
    (14, 'be_big_business_indicator', 'big_business_', false, 0, NULL),
    (15, 'be_growing_shrinking_indicator', 'growing_shrinking_indicator_', false, 10,
        'other_growing_shrinking_indicator_codes'),
    (16, 'be_high_income_executive_indicator', 'high_income_', false, 0, NULL),
    (17, 'be_high_tech_business_indicator', 'high_tech_', false, 0, NULL),
    (18, 'be_medium_business_entrepreneur_indicator', 'medium_business_', false, 0, NULL),
    (19, 'be_small_business_entrepreneur_indicator', 'small_business_', false, 0, NULL)
) t(place, column_name, prefix, is_integer, percent, other)
