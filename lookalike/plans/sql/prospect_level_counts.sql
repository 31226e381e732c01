-- uses: counted_values, category_rules
SELECT column_name, value AS level, row_count, is_rare
FROM counted_values JOIN category_rules USING (column_name)
WHERE population = 'prospects' AND market_percent > 0
