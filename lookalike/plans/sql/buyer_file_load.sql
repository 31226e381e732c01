-- uses: buyer_line_fields
SELECT file_name, line_no,
    CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_value'
        ELSE if(regexp_full_match(f[2], '-?[0-9]{1,18}(\.0)?'), 'ok', 'bad_id')
    END AS status,
    if(status = 'ok', f[1], NULL) AS source_system,
    if(status = 'ok', split_part(f[2], '.', 1), NULL)::BIGINT AS source_system_id
FROM buyer_line_fields
