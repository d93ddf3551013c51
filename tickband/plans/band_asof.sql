-- Each valid tick with the band of the 14 newest history rows issued strictly before it (brute force).
WITH records AS (
    SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(msg_value) AS msg_value
    FROM tick_messages GROUP BY msg_partition, msg_offset
), fields AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN []::VARCHAR[] ELSE string_split(msg_value, ',') END AS parts
    FROM records
), priced AS (
    SELECT *, regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS price_text FROM fields WHERE len(parts) >= 4
), ticks AS (
    SELECT msg_partition, msg_offset, msg_ts, parts[1] AS key, parts[2] AS ticker, parts[3] AS timeissued,
           TRY_CAST(price_text AS DOUBLE) AS price, floor(epoch_us(msg_ts) / 2000000)::BIGINT AS batch_id
    FROM priced
    WHERE regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(price_text AS DOUBLE))
), hist AS (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS t,
           CASE WHEN regexp_full_match(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g') AS DOUBLE))
                THEN TRY_CAST(regexp_replace(PRICE_INFO.price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p
    FROM price_history WHERE PRICE_INFO.ticker IS NOT NULL
), candidates AS (
    SELECT k.msg_partition, k.msg_offset, h.p,
           row_number() OVER (PARTITION BY k.msg_partition, k.msg_offset ORDER BY h.t DESC, h.rowkey DESC) AS r
    FROM ticks k JOIN hist h ON h.ticker = k.ticker AND h.t IS NOT NULL AND h.t < k.timeissued
), stats AS (
    SELECT msg_partition, msg_offset, count(p) AS n,
           CASE WHEN min(p) = max(p) THEN min(p) ELSE avg(p) END AS mean,
           CASE WHEN count(p) < 2 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE stddev_samp(p) END AS sd
    FROM candidates WHERE r <= 14 GROUP BY msg_partition, msg_offset
)
SELECT k.msg_partition, k.msg_offset, k.key, k.ticker, k.timeissued, k.price, coalesce(s.n, 0) AS n, s.mean, s.sd,
       s.mean - 1.645 * s.sd AS lower, s.mean + 1.645 * s.sd AS upper
FROM ticks k LEFT JOIN stats s USING (msg_partition, msg_offset)
