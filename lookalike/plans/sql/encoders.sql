-- The feature list that each population gives.
-- uses: attribute_values, counted_values, category_rules, numeric_rules
WITH kept AS (
    SELECT population, column_name FROM attribute_values GROUP BY ALL HAVING 2 * count(value) >= count(*)
), features AS (
    SELECT population, 0 AS part, place, 0 AS level_no, column_name, NULL AS level,
        if(place = 7, 'be_yellow_pages_number_of_years', column_name) AS feature
    FROM kept JOIN numeric_rules USING (column_name)
    UNION ALL
    SELECT population, 1, place,
        row_number() OVER (
            PARTITION BY population, column_name
            ORDER BY if(is_integer, TRY_CAST(level AS BIGINT), 0) NULLS LAST, level
        ),
        column_name, level, prefix || level
    FROM (SELECT DISTINCT population, column_name, level FROM counted_values)
    JOIN kept USING (population, column_name)
    JOIN category_rules USING (column_name)
)
SELECT population, (row_number() OVER (PARTITION BY population ORDER BY part, place, level_no) - 1)::INT AS position,
    feature, column_name, level
FROM features
WHERE level_no <> 1
