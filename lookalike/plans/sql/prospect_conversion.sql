-- uses: memberships, purchases
SELECT enterprise_key, listed_on,
    count(*) FILTER (invoice_day - listed_on BETWEEN 1 AND 90) AS window_lines,
    min(invoice_day - listed_on) FILTER (invoice_day - listed_on BETWEEN 1 AND 90)::INT AS days_to_purchase,
    CASE WHEN min(invoice_day) <= listed_on THEN 'already_buying' WHEN window_lines > 0 THEN 'converted' ELSE 'open' END
        AS status
FROM (SELECT enterprise_key, min(listed_at)::DATE AS listed_on FROM prospects GROUP BY ALL)
LEFT JOIN memberships USING (enterprise_key)
LEFT JOIN purchases USING (customer_key)
WHERE enterprise_key IS NOT NULL
GROUP BY enterprise_key, listed_on
