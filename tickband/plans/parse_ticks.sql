-- Distinct tick records split at commas (no quoting), with the price read as a finite decimal.
WITH records AS (
    SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(msg_value) AS msg_value
    FROM tick_messages GROUP BY msg_partition, msg_offset
), fields AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN []::VARCHAR[] ELSE string_split(msg_value, ',') END AS parts
    FROM records
), priced AS (
    SELECT *, len(parts) AS nparts, regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS price_text FROM fields
), valued AS (
    SELECT *, CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(price_text AS DOUBLE) END AS v
    FROM priced
)
SELECT msg_partition, msg_offset, msg_ts, parts[1] AS key, parts[2] AS ticker, parts[3] AS timeissued,
       CASE WHEN nparts >= 4 AND isfinite(v) THEN v END AS price,
       CASE WHEN nparts < 4 THEN 'too_few_fields' WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_price' END AS error
FROM valued
