-- uses: counted_values
SELECT level AS sic_level, sum(row_count)::BIGINT AS buyers, count(*) AS code_count, buyers / max(total_rows) AS share
FROM counted_values
WHERE population = 'buyers' AND column_name = 'be_primary_sic_code'
GROUP BY level
