SELECT
    if(invoice_date_key BETWEEN 19000101 AND 20991231 AND try_strptime(invoice_date_key::VARCHAR, '%Y%m%d') IS NOT NULL,
        invoice_date_key // 100, -1) AS invoice_month,
    count(*) AS line_count, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
    min(first_load) AS first_loaded_at, max(first_load) AS last_loaded_at
FROM (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_load FROM fact_sales GROUP BY ALL)
GROUP BY ALL
