-- uses: assigned_values, category_rules, profiles
WITH listings AS (
    SELECT row_ord::VARCHAR AS row_id, strftime(listed_at, '%Y%m')::INT AS listed_month,
        count(*) OVER (PARTITION BY strftime(listed_at, '%Y%m')) AS prospect_rows
    FROM prospects
), weighted AS (
    SELECT column_name, listed_month, prospect_rows, value, assigned, 1 / prospect_rows AS weight
    FROM assigned_values JOIN listings USING (row_id)
    WHERE population = 'prospects' AND EXISTS (FROM profiles)
    UNION ALL
    SELECT column_name, listed_month, prospect_rows, value, assigned, -1 / (SELECT count(*) FROM profiles)
    FROM assigned_values, (SELECT DISTINCT listed_month, prospect_rows FROM listings)
    WHERE population = 'buyers'
)
SELECT column_name, listed_month, prospect_rows, sum(abs(difference)) / 2 AS distance
FROM (
    SELECT column_name, listed_month, prospect_rows, value IS NULL, assigned, sum(weight) AS difference
    FROM weighted SEMI JOIN category_rules USING (column_name)
    GROUP BY ALL
)
GROUP BY ALL
