-- The buyer list with account numbers of at least six characters.
SELECT row_ord, source_system,
    CASE
        WHEN length(source_system_id) >= 6 THEN source_system_id
        WHEN source_system_id[1] IN ('+', '-') THEN source_system_id[1] || lpad(source_system_id[2:], 5, '0')
        ELSE lpad(source_system_id, 6, '0')
    END AS padded_id
FROM known_buyers
