-- uses: sales_cohort
WITH usable AS (
    SELECT source_system, coalesce(nullif(ltrim(source_system_id, '0'), ''), '0') AS source_system_id
    FROM known_buyers
    WHERE regexp_full_match(source_system_id, '[0-9]+')
), listed AS (
    SELECT source_system, source_system_id FROM sales_cohort WHERE source_system_id IS NOT NULL
    UNION
    SELECT * FROM usable WHERE source_system = 'Lubes'
)
SELECT *, NOT EXISTS (
    FROM usable u WHERE u.source_system = l.source_system AND u.source_system_id = l.source_system_id
) AS is_new
FROM listed l
