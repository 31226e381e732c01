-- The attribute deliveries with each line's status and, if that is 'ok', its typed fields.
-- uses: attribute_line_fields
SELECT row_ord, file_name, line_no, status, ok[1] AS enterprise_key, ok[2] AS be_company_name,
    ok[3] AS be_primary_city_name, ok[4] AS be_primary_sic_code, ok[5] AS be_location_sales_volume_description,
    ok[6]::INT AS be_location_employees, ok[7]::DOUBLE AS be_white_collar_pct, ok[8]::INT AS be_production_date
FROM (
    SELECT *,
        CASE
            WHEN f IS NULL THEN 'malformed'
            WHEN regexp_full_match(f[1], 'A[0-9]+') IS NOT TRUE THEN 'bad_key'
            WHEN NOT regexp_full_match(f[6], '[0-9]{1,9}(\.0)?') OR NOT regexp_full_match(f[8], '[0-9]{1,9}(\.0)?')
                OR NOT regexp_full_match(f[7], '[0-9]{1,9}(\.[0-9]+)?') THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', f, NULL) AS ok
    FROM attribute_line_fields
)
