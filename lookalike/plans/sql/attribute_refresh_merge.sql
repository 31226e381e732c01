-- uses: market, judged_attribute_lines
WITH versions AS (
    SELECT *, false AS delivered FROM market
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM judged_attribute_lines WHERE status = 'ok'
)
SELECT enterprise_key,
    CASE
        WHEN bool_and(delivered) OVER enterprise THEN 'inserted'
        WHEN NOT bool_or(delivered) OVER enterprise THEN 'untouched'
        ELSE if(delivered, 'updated', 'stale')
    END AS action,
    be_company_name, be_primary_city_name, be_primary_sic_code, be_location_sales_volume_description,
    be_location_employees, if(isfinite(be_white_collar_pct), be_white_collar_pct, NULL) AS be_white_collar_pct,
    be_production_date
FROM versions
WINDOW enterprise AS (PARTITION BY enterprise_key)
QUALIFY row_number() OVER (enterprise ORDER BY be_production_date DESC NULLS LAST, delivered DESC, row_ord DESC) = 1
