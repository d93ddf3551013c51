-- latest_n over the history after every replay batch: each tick key's last write replaces its stored row.
WITH records AS (
    SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(msg_value) AS msg_value
    FROM tick_messages GROUP BY msg_partition, msg_offset
), fields AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN []::VARCHAR[] ELSE string_split(msg_value, ',') END AS parts
    FROM records
), priced AS (
    SELECT *, regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS price_text FROM fields WHERE len(parts) >= 4
), ticks AS (
    SELECT msg_partition, msg_offset, parts[1] AS key, parts[2] AS ticker, parts[3] AS timeissued, price_text,
           floor(epoch_us(msg_ts) / 2000000)::BIGINT AS batch_id
    FROM priced
    WHERE regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(price_text AS DOUBLE))
), last_write AS (
    SELECT key AS rowkey, ticker, timeissued, price_text AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_id DESC, msg_offset DESC, msg_partition DESC) AS w
        FROM ticks) WHERE w = 1
), merged AS (
    SELECT * FROM last_write
    UNION ALL
    SELECT rowkey, PRICE_INFO.ticker, PRICE_INFO.timeissued, PRICE_INFO.price FROM price_history
    WHERE rowkey NOT IN (SELECT rowkey FROM last_write)
)
SELECT rowkey, ticker, timeissued, price, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS INTEGER) AS rank
    FROM merged WHERE ticker IS NOT NULL
) WHERE rank <= 14
