-- uses: cohort_lines
SELECT invoice_no, line_no, invoice_date_key, customer_key, customer_id::VARCHAR AS source_system_id,
    product_desc, revenue, is_mob
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM cohort_lines)
