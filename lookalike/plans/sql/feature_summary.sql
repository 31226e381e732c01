-- uses: buyer_features, prospect_features, encoder_fit
SELECT population, position, feature, count(*) AS row_count, count(*) FILTER (x <> 0) AS nonzero_rows,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (
    SELECT population, position, feature, features[position + 1] AS x
    FROM encoder_fit, (
        SELECT 'buyers' AS population, features FROM buyer_features
        UNION ALL
        SELECT 'prospects', features FROM prospect_features
    )
)
GROUP BY ALL
