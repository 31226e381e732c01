-- uses: numeric_rules
WITH measures AS (
    FROM (SELECT TRY_CAST(COLUMNS('^be_') AS DOUBLE) FROM firmographics) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(x) AND column_name IN (SELECT column_name FROM numeric_rules WHERE place > 0)
), ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measures
    GROUP BY column_name
)
SELECT column_name, bin::INT AS bin, lo + (hi - lo) * (bin - 1) / 10 AS bin_low, lo + (hi - lo) * bin / 10 AS bin_high,
    count(*) FILTER (least(1 + floor(10 * (x - lo) / (hi - lo)), 10) = bin) AS row_count
FROM ranges JOIN measures USING (column_name), range(1, 11) t(bin)
GROUP BY column_name, bin, lo, hi
