-- uses: purchases
WITH months AS (
    SELECT n, last_day(DATE '2016-12-01' + to_months(n::INT)) AS as_of,
        strftime(as_of, '%Y%m%d')::INT AS end_key, end_key - 10000 AS cutoff_key
    FROM range(28) t(n)
), buying AS (
    SELECT n, customer_key, count(*) AS lines
    FROM months JOIN purchases ON invoice_date_key BETWEEN cutoff_key AND end_key
    GROUP BY ALL
), compared AS (
    SELECT coalesce(now.n, prior.n + 1) AS n, now.lines, prior.lines AS prior_lines
    FROM buying now FULL JOIN buying prior ON now.n = prior.n + 1 AND now.customer_key = prior.customer_key
)
SELECT as_of, cutoff_key, coalesce(sum(lines), 0)::BIGINT AS line_count, count(lines) AS buyers,
    count(lines) FILTER (prior_lines IS NULL) AS entered, count(prior_lines) FILTER (lines IS NULL) AS lapsed
FROM months LEFT JOIN compared USING (n)
WHERE n > 0
GROUP BY ALL
