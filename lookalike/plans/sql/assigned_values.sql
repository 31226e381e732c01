-- Attribute values with the buyers' level that they count as.
-- uses: attribute_values, buyer_levels, category_rules
SELECT v.*, if(v.value IS NULL, NULL, coalesce(l.level, r.other)) AS assigned
FROM attribute_values v
LEFT JOIN buyer_levels l ON l.column_name = v.column_name AND l.level = v.value
LEFT JOIN category_rules r ON r.column_name = v.column_name
