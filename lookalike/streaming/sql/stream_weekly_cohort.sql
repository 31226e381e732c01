-- uses: purchases
SELECT date_trunc('week', invoice_day)::DATE AS week_start, warehouse_key, count(*) AS line_count,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
    count(*) FILTER (loaded_at::DATE - invoice_day > 7) AS late_lines
FROM purchases
WHERE year(invoice_day) BETWEEN 1900 AND 2099
GROUP BY ALL
