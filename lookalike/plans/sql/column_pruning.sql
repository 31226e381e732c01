WITH counted AS (
    SELECT column_name, count(*) AS total_rows,
        count(value) FILTER (column_type <> 'DOUBLE' OR isfinite(TRY_CAST(value AS DOUBLE))) AS filled_rows,
        any_value(place)::INT AS position
    FROM (SELECT COLUMNS(*)::VARCHAR FROM prospects) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN (SELECT column_name, column_type, row_number() OVER () - 1 AS place FROM (DESCRIBE prospects))
        USING (column_name)
    GROUP BY column_name
)
SELECT column_name, position, filled_rows,
    position BETWEEN 2 AND 16 AS by_position,
    position >= 43 OR column_name IN (
        'be_match_level', 'be_match_score', 'be_contact_manager', 'be_franchise_specialty_description1',
        'be_production_date', 'be_primary_address', 'be_primary_city_name', 'be_primary_state_abbreviation',
        'be_primary_zip_code'
    ) AS by_name,
    starts_with(column_name, 'be_contact') AS by_prefix,
    2 * filled_rows < total_rows AS by_sparsity,
    NOT (by_position OR by_name OR by_prefix OR by_sparsity) AS kept
FROM counted
