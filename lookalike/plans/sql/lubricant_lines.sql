-- Sales lines that meet the cohort's conditions, apart from the date and the product line.
SELECT *,
    coalesce(product_category LIKE '%MOB%', false)::INT AS is_mob,
    CASE WHEN invoice_date_key BETWEEN 10000101 AND 99991231
        THEN try_strptime(invoice_date_key::VARCHAR, '%Y%m%d')::DATE
    END AS invoice_day
FROM fact_sales
WHERE product_segmentation = 'LUBES' AND customer_key <> 6559
    AND is_closed = 0 AND is_national_account = 'N'
    AND mode_of_transport_code = 'TRK' AND warehouse_type = 'Warehouse' AND warehouse_key IN (2, 9, 19, 23, 37, 55)
    AND product_group <> 'LBTY' AND NOT contains(product_group, 'TE')
