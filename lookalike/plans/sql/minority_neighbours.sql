-- uses: prospect_features
WITH labelled AS (
    SELECT row_ord, features, lubes_combined > 0 AS label FROM prospect_features JOIN prospects USING (row_ord)
), minority AS (
    FROM labelled WHERE label = (SELECT 2 * count(*) FILTER (label) <= count(*) FROM labelled)
), pairs AS (
    SELECT a.row_ord, b.row_ord AS neighbour_row, list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b ON a.row_ord <> b.row_ord
)
SELECT row_ord, row_number() OVER (PARTITION BY row_ord ORDER BY distance, neighbour_row)::INT AS neighbour_rank,
    neighbour_row, distance
FROM pairs
QUALIFY neighbour_rank <= 5
