-- The first attribute row of each enterprise.
SELECT *
FROM firmographics
WHERE enterprise_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enterprise_key ORDER BY row_ord) = 1
