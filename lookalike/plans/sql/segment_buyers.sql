-- uses: lubricant_lines
SELECT product_sub_category AS segment, customer_key, count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_address_key) AS ship_tos,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue, avg(is_mob) AS mob_share,
    min(invoice_date_key) AS first_date_key, max(invoice_date_key) AS last_date_key
FROM lubricant_lines
WHERE invoice_date_key >= 20180331 AND product_sub_category IN ('PASSENGER CAR', 'COMMERCIAL', 'INDUSTRIAL')
GROUP BY ALL
