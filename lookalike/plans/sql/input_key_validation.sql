-- uses: links
WITH keys AS (
    SELECT 'known_buyers' AS table_name, source_system AS a, source_system_id AS b FROM known_buyers
    UNION ALL SELECT 'dim_customer', source_system, source_system_id FROM dim_customer
    UNION ALL SELECT 'crosswalk', customer_key::VARCHAR, '' FROM crosswalk
    UNION ALL SELECT 'firmographics', enterprise_key, '' FROM firmographics
), accounts AS (
    SELECT 'crosswalk' AS table_name, customer_key FROM crosswalk
    UNION ALL SELECT 'prospects', customer_key FROM prospects
    UNION ALL SELECT 'fact_sales', customer_key FROM fact_sales
), judged AS (
    SELECT table_name, 'null_key' AS check_name, a || b IS NULL AS bad FROM keys
    UNION ALL
    SELECT table_name, 'repeated_key', a || b IS NOT NULL AND row_number() OVER (PARTITION BY table_name, a, b) > 1
    FROM keys
    UNION ALL
    SELECT table_name, 'unknown_account', customer_key NOT IN (SELECT customer_key FROM dim_customer) FROM accounts
    UNION ALL
    SELECT 'crosswalk', 'unknown_enterprise',
        enterprise_key NOT IN (SELECT enterprise_key FROM firmographics WHERE enterprise_key IS NOT NULL)
    FROM links
)
SELECT table_name, check_name, count(*) AS total_rows, count(*) FILTER (bad) AS bad_rows, bad_rows = 0 AS passed
FROM judged
GROUP BY 1, 2
