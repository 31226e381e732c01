-- The crosswalk with enterprise keys as the attribute supplier writes them.
SELECT row_ord AS link_row, customer_key, 'A' || regexp_extract(enterprise_no, '^[^.]*') AS enterprise_key
FROM crosswalk
