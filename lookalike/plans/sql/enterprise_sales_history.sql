-- uses: links
WITH owners AS (
    SELECT customer_key, arg_min(enterprise_key, link_row) AS enterprise_key
    FROM links
    WHERE enterprise_key IS NOT NULL
    GROUP BY customer_key
), lines AS (
    SELECT customer_key, revenue, invoice_date_key // 10000 AS yr,
        product_segmentation IS NOT DISTINCT FROM 'LUBES' AS lubes
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM fact_sales WHERE invoice_date_key BETWEEN 20160101 AND 20181231)
)
SELECT enterprise_key, accounts, coalesce(COLUMNS('_yr|_rev'), 0)::DECIMAL(24, 2)
FROM (
    SELECT enterprise_key, count(DISTINCT customer_key) AS accounts,
        sum(revenue) FILTER (lubes AND yr = 2016) AS lubes_yr16,
        sum(revenue) FILTER (lubes AND yr = 2017) AS lubes_yr17,
        sum(revenue) FILTER (lubes AND yr = 2018) AS lubes_yr18,
        sum(revenue) FILTER (NOT lubes AND yr = 2016) AS other_yr16,
        sum(revenue) FILTER (NOT lubes AND yr = 2017) AS other_yr17,
        sum(revenue) FILTER (NOT lubes AND yr = 2018) AS other_yr18,
        sum(revenue) AS total_rev
    FROM lines LEFT JOIN owners USING (customer_key)
    GROUP BY enterprise_key
)
