-- uses: cohort_lines
SELECT 'AF' AS source_system, customer_id::VARCHAR AS source_system_id,
    COLUMNS('^customer_addr'), COLUMNS('^product_'), is_mob
FROM cohort_lines
