-- uses: attribute_values, counted_values, encoders
FROM (
    SELECT row_id::BIGINT AS row_ord, position, feature,
        CASE
            WHEN e.level IS NOT NULL THEN (c.level = e.level)::DOUBLE
            WHEN feature = column_name THEN v.value::DOUBLE
            ELSE 2019 - v.value::DOUBLE
        END AS value
    FROM attribute_values v
    JOIN encoders e USING (population, column_name)
    LEFT JOIN counted_values c USING (population, column_name, value)
    WHERE population = 'prospects'
)
WHERE value <> 0
