-- The vectors, under the buyers' encoder, of all rows that miss no numeric feature.
-- uses: assigned_values, encoder_fit
SELECT population, row_id, list(x ORDER BY position) AS features
FROM (
    SELECT population, row_id, position,
        CASE
            WHEN level IS NOT NULL THEN (assigned IS NOT DISTINCT FROM level)::DOUBLE
            WHEN feature = column_name THEN value::DOUBLE
            ELSE 2019 - value::DOUBLE
        END AS x
    FROM assigned_values JOIN encoder_fit USING (column_name)
)
GROUP BY ALL
HAVING count(x) = count(*)
