-- The dimension before and after its change feed.
-- uses: dimension_merge
SELECT *, NULL::BIGINT AS last_change_seq, 'before' AS version FROM dim_customer
UNION ALL
SELECT *, 'after' FROM dimension_merge
