-- uses: counted_values, buyer_null_profile, buyer_levels, category_rules
SELECT p.column_name, p.value AS level, p.row_count AS prospect_rows, l.level AS encoded_as
FROM counted_values p
ANTI JOIN counted_values b ON b.population = 'buyers' AND b.column_name = p.column_name AND b.value = p.value
JOIN buyer_null_profile n ON n.column_name = p.column_name AND n.kept
JOIN category_rules r ON r.column_name = p.column_name
LEFT JOIN buyer_levels l ON l.column_name = p.column_name AND l.level = r.other
WHERE p.population = 'prospects'
