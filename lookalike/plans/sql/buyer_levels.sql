-- uses: counted_values
SELECT column_name, level, sum(row_count)::BIGINT AS row_count
FROM counted_values
WHERE population = 'buyers'
GROUP BY ALL
