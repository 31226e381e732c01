-- uses: buyer_features, encoder_fit
WITH cells AS (SELECT enterprise_key, position, feature, features[position + 1] AS x FROM buyer_features, encoder_fit)
SELECT a.position AS position_a, b.position AS position_b, a.feature AS feature_a, b.feature AS feature_b,
    count(*) FILTER (a.x <> 0 AND b.x <> 0) AS both_nonzero,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.enterprise_key = b.enterprise_key AND a.position < b.position
GROUP BY 1, 2, 3, 4
