-- uses: links
SELECT enterprise_key, e.customer_key, d.customer_key IS NOT NULL AS in_dimension, customer_name,
    link_count, account_count
FROM (
    SELECT enterprise_key, first(customer_key ORDER BY link_row) AS customer_key,
        count(*) AS link_count, count(DISTINCT customer_key) AS account_count
    FROM links
    WHERE enterprise_key IS NOT NULL
    GROUP BY enterprise_key
) e LEFT JOIN dim_customer d ON d.customer_key = e.customer_key
