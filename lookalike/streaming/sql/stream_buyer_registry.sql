-- uses: purchases
SELECT customer_key, count(*) AS line_count, min(invoice_date_key) AS first_date_key,
    max(invoice_date_key) AS last_date_key,
    last(warehouse_key ORDER BY invoice_date_key, invoice_no, warehouse_key) AS last_warehouse_key,
    last_date_key >= 20180331 AS is_active
FROM purchases
WHERE invoice_date_key IS NOT NULL
GROUP BY customer_key
