-- Each pair of an account and one of its enterprises.
-- uses: links
SELECT DISTINCT customer_key, enterprise_key
FROM links
WHERE customer_key IS NOT NULL AND enterprise_key IS NOT NULL
