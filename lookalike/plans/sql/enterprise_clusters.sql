-- uses: links, memberships
WITH RECURSIVE joined AS (
    SELECT DISTINCT a.enterprise_key AS near, b.enterprise_key AS far
    FROM memberships a JOIN memberships b USING (customer_key)
), reached(enterprise_key, other) AS (
    SELECT enterprise_key, enterprise_key FROM links WHERE enterprise_key IS NOT NULL
    UNION
    SELECT enterprise_key, far FROM reached JOIN joined ON near = other
), clustered AS (
    SELECT enterprise_key, min(other) AS cluster_key, count(*) AS cluster_enterprises FROM reached GROUP BY ALL
)
SELECT *
FROM clustered JOIN (
    SELECT cluster_key, count(DISTINCT customer_key) AS cluster_accounts
    FROM clustered JOIN links USING (enterprise_key)
    GROUP BY ALL
) USING (cluster_key)
