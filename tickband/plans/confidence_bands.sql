-- Per ticker: n, mean, sample sd of usable prices among the 14 newest rows, and mean -/+ 1.645 sd.
WITH recent AS (
    SELECT PRICE_INFO.ticker AS ticker, regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g') AS t,
           row_number() OVER (PARTITION BY PRICE_INFO.ticker
                              ORDER BY PRICE_INFO.timeissued DESC NULLS LAST, rowkey DESC) AS rank
    FROM price_history WHERE PRICE_INFO.ticker IS NOT NULL
), usable AS (
    SELECT ticker, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS p
    FROM recent WHERE rank <= 14
), stats AS (
    SELECT ticker, count(p) AS n,
           CASE WHEN min(p) = max(p) THEN min(p) ELSE avg(p) END AS mean,
           CASE WHEN count(p) < 2 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE stddev_samp(p) END AS sd
    FROM usable GROUP BY ticker
)
SELECT ticker, n, mean, sd, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper FROM stats
