-- uses: buyer_line_fields, attribute_line_fields
SELECT feed, file_name, field_no::INT AS field_no, count(*) - count(x) AS null_count,
    count(*) FILTER (regexp_full_match(x, '-?[0-9]{1,18}')) AS integer_count,
    count(*) FILTER (regexp_full_match(x, '-?[0-9]{1,18}\.[0-9]+')) AS decimal_count,
    count(x) - integer_count - decimal_count AS text_count,
    CASE WHEN text_count > 0 OR count(x) = 0 THEN 'string' WHEN decimal_count > 0 THEN 'double' ELSE 'bigint' END
        AS inferred_type
FROM (
    SELECT 'buyer' AS feed, file_name, generate_subscripts(f, 1) AS field_no, unnest(f) AS x FROM buyer_line_fields
    UNION ALL
    SELECT 'attribute', file_name, generate_subscripts(f, 1), unnest(f) FROM attribute_line_fields
)
GROUP BY 1, 2, 3
