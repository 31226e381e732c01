-- uses: contact_cleanup
SELECT row_index, '="' || replace(COLUMNS(* EXCLUDE (row_index))::VARCHAR, '"', '""') || '"'
FROM (SELECT row_number() OVER (ORDER BY customer_key) - 1 AS row_index, * FROM contact_cleanup)
