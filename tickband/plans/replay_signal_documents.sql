-- Exact-mode documents: every valid tick whose 2-second arrival batch has a signalling tick of the same ticker.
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
), recent AS (
    SELECT ticker, p, row_number() OVER (PARTITION BY ticker ORDER BY t DESC NULLS LAST, rowkey DESC) AS rank FROM hist
), bands AS (
    SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper
    FROM (SELECT ticker, count(p) AS n,
           CASE WHEN min(p) = max(p) THEN min(p) ELSE avg(p) END AS mean,
           CASE WHEN count(p) < 2 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE stddev_samp(p) END AS sd FROM recent WHERE rank <= 14 GROUP BY ticker)
), scored AS (
    SELECT *, CASE WHEN n IS NULL OR n = 0 THEN 'NO_HISTORY'
                   WHEN sd IS NULL THEN 'NO_BAND'
                   WHEN price >= upper AND price <= lower THEN 'BOTH'
                   WHEN price >= upper THEN 'SELL'
                   WHEN price <= lower THEN 'BUY'
                   ELSE 'HOLD' END AS signal
    FROM (SELECT k.*, b.n, b.mean, b.sd, b.lower, b.upper FROM ticks k LEFT JOIN bands b ON k.ticker = b.ticker)
), signalling AS (
    SELECT DISTINCT batch_id, ticker FROM scored WHERE signal IN ('SELL', 'BUY', 'BOTH')
)
SELECT s.batch_id, s.msg_partition, s.msg_offset,
       {'key': s.key, 'ticker': s.ticker, 'timeissued': s.timeissued, 'price': s.price, 'currency': 'GBP'} AS priceInfo,
       {'op_type': 1, 'op_time': CAST(s.batch_id * 2000 AS VARCHAR)} AS operation
FROM scored s JOIN signalling g ON s.batch_id = g.batch_id AND s.ticker = g.ticker
