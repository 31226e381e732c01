-- uses: market, profiles
SELECT ['both', 'state', 'industry', 'all'][grouping(state, sic4) + 1] AS grain, state, sic4,
    count(*) AS enterprises, count(buyer_row) AS buyers, buyers / enterprises AS penetration
FROM (
    SELECT m.be_primary_state_abbreviation AS state, buyer_row,
        coalesce(left(regexp_extract(m.be_primary_sic_code, '^[^.]*'), 4), 'nan') AS sic4
    FROM market m LEFT JOIN profiles USING (enterprise_key)
)
GROUP BY CUBE (state, sic4)
HAVING enterprises > 0
