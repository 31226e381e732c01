-- uses: padded_buyers, links, market
SELECT b.row_ord, b.source_system, b.padded_id, count(DISTINCT d.customer_key) AS account_count,
    count(DISTINCT l.enterprise_key) AS enterprise_count, count(DISTINCT m.enterprise_key) AS described_count,
    CASE
        WHEN account_count = 0 THEN 'no_account'
        WHEN enterprise_count = 0 THEN 'no_enterprise'
        WHEN described_count = 0 THEN 'no_attributes'
        WHEN enterprise_count > 1 THEN 'ambiguous'
        ELSE 'linked'
    END AS status
FROM padded_buyers b
LEFT JOIN dim_customer d ON d.source_system = b.source_system AND d.source_system_id = b.padded_id
LEFT JOIN links l ON l.customer_key = d.customer_key
LEFT JOIN market m ON m.enterprise_key = l.enterprise_key
GROUP BY 1, 2, 3
