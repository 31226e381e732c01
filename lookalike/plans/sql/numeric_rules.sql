-- The numeric features in order.
SELECT unnest(range(8)) AS place, unnest([
    'be_metro_micro_indicator', 'be_location_employees', 'be_location_sales_k', 'be_credit_score',
    'be_white_collar_pct', 'be_fleet_size', 'be_corporate_employees', 'be_year_first_appeared_in_yellow_pages'
]) AS column_name
