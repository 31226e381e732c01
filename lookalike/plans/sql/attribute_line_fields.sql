-- The lines of the attribute deliveries with their fields. In ISO-8859-1 a byte is its code point.
WITH decoded AS (
    SELECT *, regexp_replace(array_to_string(
        list_transform(regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ), '\r$', '') AS line
    FROM attribute_file_lines
)
SELECT row_ord, file_name, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){8}') THEN list_transform(
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
        ),
        lambda x: if(x IN ['', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan'], NULL, x)
    ) END AS f
FROM decoded
WHERE line_no <> 1 AND line <> ''
