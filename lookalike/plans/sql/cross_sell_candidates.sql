-- uses: memberships, market
SELECT enterprise_key, count(DISTINCT customer_key) AS active_accounts, count(*) AS line_count,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue, max(invoice_date_key) AS last_date_key,
    be_company_name, be_primary_sic_code
FROM fact_sales JOIN memberships USING (customer_key) LEFT JOIN market USING (enterprise_key)
WHERE invoice_date_key >= 20180331
GROUP BY enterprise_key, be_company_name, be_primary_sic_code
HAVING count(*) FILTER (product_segmentation = 'LUBES') = 0
