-- uses: profiles, links, cohort_lines
SELECT row_ord, enterprise_key,
    CASE
        WHEN enterprise_key IS NULL THEN 'no_key'
        WHEN enterprise_key IN (SELECT enterprise_key FROM profiles) THEN 'known_buyer'
        WHEN enterprise_key IN (SELECT enterprise_key FROM links SEMI JOIN cohort_lines USING (customer_key))
            THEN 'recent_buyer'
        ELSE if(row_ord > min(row_ord) OVER (PARTITION BY enterprise_key), 'repeat', 'open')
    END AS status
FROM prospects
