-- uses: encoded_rows
SELECT row_ord, enterprise_key, customer_key, features
FROM prospects JOIN encoded_rows ON population = 'prospects' AND row_id = row_ord::VARCHAR
WHERE customer_group = 'AF' AND enterprise_key IS NOT NULL AND customer_key IS NOT NULL
    AND isfinite(COLUMNS('^(lubes_combined|.*_yr1.|total_rev)$'))
