-- uses: contact_versions
WITH compared AS (
    SELECT customer_key, field,
        max(x) FILTER (version = 'before') AS old_value, max(x) FILTER (version = 'after') AS new_value
    FROM contact_versions UNPIVOT (x FOR field IN (COLUMNS(* EXCLUDE (customer_key, last_change_seq, version))))
    GROUP BY ALL
)
SELECT customer_key,
    CASE WHEN count(old_value) = 0 THEN 'added' WHEN count(new_value) = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    string_agg(field, ',' ORDER BY field) FILTER (old_value <> new_value) AS changed_columns,
    max(old_value) FILTER (field = 'customer_phone') AS old_phone,
    max(new_value) FILTER (field = 'customer_phone') AS new_phone
FROM compared
GROUP BY customer_key
HAVING bool_or(old_value IS DISTINCT FROM new_value)
