-- Every attribute of the buyers, the market and the candidates as text, with industry codes rolled up.
-- uses: profiles, market
SELECT population, row_id, column_name,
    CASE column_name
        WHEN 'be_primary_sic_code' THEN coalesce(left(regexp_extract(written, '^[^.]*'), 4), 'nan')
        WHEN 'be_naics_code8' THEN coalesce(left(regexp_extract(written, '^[^.]*'), 6), 'nan')
        WHEN 'be_white_collar_pct' THEN if(isfinite(TRY_CAST(written AS DOUBLE)), written, NULL)
        ELSE written
    END AS value
FROM (
    SELECT 'buyers' AS population, enterprise_key AS row_id, COLUMNS('^be_')::VARCHAR FROM profiles
    UNION ALL
    SELECT 'market', enterprise_key, COLUMNS('^be_')::VARCHAR FROM market
    UNION ALL
    SELECT 'prospects', row_ord::VARCHAR, COLUMNS('^be_')::VARCHAR FROM prospects
) UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^be_')))
