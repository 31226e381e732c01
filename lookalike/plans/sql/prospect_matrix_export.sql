-- uses: prospect_features
SELECT row_number() OVER (ORDER BY row_ord) - 1 AS row_index, * FROM prospect_features
