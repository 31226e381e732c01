-- The lines of the buyer lists with their fields, which are null if a line is malformed.
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){2}') THEN list_transform(
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
        ),
        lambda x: if(x IN ['', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan'], NULL, x)
    ) END AS f
FROM (SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM buyer_file_lines)
WHERE line_no <> 1 AND line <> ''
