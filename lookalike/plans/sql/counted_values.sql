-- How often each population holds each category value, and the level that the value then becomes.
-- uses: attribute_values, category_rules
SELECT population, column_name, value, row_count, total_rows,
    100 * row_count < total_rows * if(population = 'buyers', percent, market_percent) AS is_rare,
    if(is_rare, if(population = 'buyers', other, market_other), value) AS level
FROM (
    SELECT population, column_name, value, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY population, column_name)::BIGINT AS total_rows
    FROM attribute_values
    GROUP BY 1, 2, 3
) JOIN category_rules USING (column_name)
WHERE value IS NOT NULL
