-- uses: encoders
SELECT feature, max(position) FILTER (population = 'buyers') AS buyer_position,
    max(position) FILTER (population = 'prospects') AS prospect_position,
    CASE
        WHEN prospect_position IS NULL THEN 'buyers_only'
        WHEN buyer_position IS NULL THEN 'prospects_only'
        ELSE if(buyer_position = prospect_position, 'same', 'moved')
    END AS status
FROM encoders
WHERE population <> 'market'
GROUP BY feature
