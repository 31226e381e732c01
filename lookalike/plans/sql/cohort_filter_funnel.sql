WITH outcomes AS (
    SELECT [
        product_segmentation = 'LUBES', customer_key <> 6559, is_closed = 0, is_national_account = 'N',
        mode_of_transport_code = 'TRK', warehouse_type = 'Warehouse', warehouse_key IN (2, 9, 19, 23, 37, 55),
        invoice_date_key >= 20180331, product_sub_category = 'PASSENGER CAR',
        product_group <> 'LBTY', NOT contains(product_group, 'TE')
    ] AS outcome, list_transform(outcome, lambda x: coalesce(x, false)::INT) AS passed
    FROM fact_sales
), steps AS (
    SELECT unnest(range(1, 12))::INT AS step_no, unnest([
        'product_segmentation', 'customer_key', 'is_closed', 'is_national_account', 'mode_of_transport_code',
        'warehouse_type', 'warehouse_key', 'invoice_date_key', 'product_sub_category', 'product_group', 'product_group'
    ]) AS column_name
)
SELECT step_no, column_name,
    count(outcome) FILTER (outcome[step_no]) AS passing,
    count(outcome) FILTER (outcome[step_no] IS NULL) AS null_rows,
    count(outcome) FILTER (list_sum(passed[:step_no]) = step_no) AS remaining,
    count(outcome) FILTER (passed[step_no] = 0 AND list_sum(passed) = 10) AS only_failure
FROM steps LEFT JOIN outcomes ON true
GROUP BY ALL
