-- uses: assigned_values, buyer_levels, market, profiles
WITH totals AS (SELECT count(*) AS m, count(buyer_row) AS b FROM market LEFT JOIN profiles USING (enterprise_key))
SELECT l.column_name, level, count(row_id) AS market_rows, count(buyer_row) AS buyer_rows,
    if(b > 0 AND market_rows > 0, (buyer_rows / b) / (market_rows / m), NULL) AS lift
FROM totals, buyer_levels l
LEFT JOIN assigned_values v ON population = 'market' AND v.column_name = l.column_name AND assigned = level
LEFT JOIN profiles ON enterprise_key = row_id
GROUP BY l.column_name, level, m, b
