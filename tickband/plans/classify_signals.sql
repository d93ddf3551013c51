-- Every valid tick scored against its ticker's current band (no time condition).
WITH records AS (
    SELECT msg_partition, msg_offset, any_value(msg_value) AS msg_value
    FROM tick_messages GROUP BY msg_partition, msg_offset
), fields AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN []::VARCHAR[] ELSE string_split(msg_value, ',') END AS parts
    FROM records
), priced AS (
    SELECT *, regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS price_text FROM fields WHERE len(parts) >= 4
), ticks AS (
    SELECT msg_partition, msg_offset, parts[1] AS key, parts[2] AS ticker, parts[3] AS timeissued,
           TRY_CAST(price_text AS DOUBLE) AS price
    FROM priced
    WHERE regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(price_text AS DOUBLE))
), recent AS (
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
), bands AS (
    SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper FROM stats
)
SELECT k.msg_partition, k.msg_offset, k.key, k.ticker, k.timeissued, k.price,
       b.n, b.mean, b.sd, b.lower, b.upper,
       CASE WHEN b.n IS NULL OR b.n = 0 THEN 'NO_HISTORY'
            WHEN b.sd IS NULL THEN 'NO_BAND'
            WHEN k.price >= b.upper AND k.price <= b.lower THEN 'BOTH'
            WHEN k.price >= b.upper THEN 'SELL'
            WHEN k.price <= b.lower THEN 'BUY'
            ELSE 'HOLD' END AS signal
FROM ticks k LEFT JOIN bands b ON k.ticker = b.ticker
