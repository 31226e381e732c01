-- uses: attribute_values, category_rules, numeric_rules
SELECT column_name, count(population) AS total_rows, count(value) AS filled_rows, 2 * filled_rows >= total_rows AS kept
FROM (SELECT column_name FROM category_rules UNION SELECT column_name FROM numeric_rules)
LEFT JOIN (FROM attribute_values WHERE population = 'buyers') USING (column_name)
GROUP BY column_name
