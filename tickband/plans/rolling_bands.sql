-- Each usable history price with the band of the 14 rows before it per ticker (text time order, nulls first).
WITH hist AS (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS t,
           CASE WHEN regexp_full_match(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g') AS DOUBLE))
                THEN TRY_CAST(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p
    FROM price_history WHERE PRICE_INFO.ticker IS NOT NULL
), framed AS (
    SELECT rowkey, ticker, t, p,
           count(p) OVER w AS n, avg(p) OVER w AS a, stddev_samp(p) OVER w AS s, min(p) OVER w AS lo, max(p) OVER w AS hi
    FROM hist
    WINDOW w AS (PARTITION BY ticker ORDER BY t ASC NULLS FIRST, rowkey ASC ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), stats AS (
    SELECT rowkey, ticker, t AS timeissued, p AS price, n,
           CASE WHEN lo = hi THEN lo ELSE a END AS mean,
           CASE WHEN n < 2 THEN NULL WHEN lo = hi THEN 0.0 ELSE s END AS sd
    FROM framed WHERE p IS NOT NULL
)
SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper FROM stats
