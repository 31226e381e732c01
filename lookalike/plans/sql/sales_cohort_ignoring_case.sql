WITH folded AS (
    SELECT *, rtrim(translate(
        COLUMNS('^(product_.*|is_national_account|mode_of_transport_code|warehouse_type)$'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), ' ') AS "any_\1"
    FROM fact_sales
    WHERE customer_key <> 6559 AND is_closed = 0 AND warehouse_key IN (2, 9, 19, 23, 37, 55)
        AND invoice_date_key >= 20180331
)
SELECT invoice_no, line_no, customer_key, product_group,
    coalesce(contains(any_product_category, 'MOB'), false)::INT AS is_mob,
    coalesce(product_segmentation = 'LUBES' AND product_sub_category = 'PASSENGER CAR'
        AND is_national_account = 'N' AND mode_of_transport_code = 'TRK' AND warehouse_type = 'Warehouse'
        AND product_group <> 'LBTY' AND NOT contains(product_group, 'TE'), false) AS in_exact,
    coalesce(any_product_segmentation = 'LUBES' AND any_product_sub_category = 'PASSENGER CAR'
        AND any_is_national_account = 'N' AND any_mode_of_transport_code = 'TRK' AND any_warehouse_type = 'WAREHOUSE'
        AND any_product_group <> 'LBTY' AND NOT contains(any_product_group, 'TE'), false) AS in_relaxed
FROM folded
WHERE in_exact OR in_relaxed
