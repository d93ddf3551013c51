"""DuckDB SQL that states what each job returns, for tests against the Spark plans.

Each constant is one self-contained query over the tables registered as
views under their own names (``tick_messages``, ``price_history``,
``price_documents``, ``batch_offsets``, ``sink_writes``). The queries are written for clarity, often by brute
force, not for speed; they share a few common table expressions, defined
once below.
"""

from __future__ import annotations

# A usable price: optional sign, digits with at most one point (at least one
# digit), optional exponent; finite after surrounding white space is removed.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _usable(text: str) -> str:
    t = _trim(text)
    return (f"CASE WHEN regexp_full_match({t}, '{DECIMAL}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _signal(price: str, prefix: str = "") -> str:
    p = prefix
    return (f"CASE WHEN {p}n IS NULL OR {p}n = 0 THEN 'NO_HISTORY' WHEN {p}sd IS NULL THEN 'NO_BAND' "
            f"WHEN {price} >= {p}upper AND {price} <= {p}lower THEN 'BOTH' WHEN {price} >= {p}upper THEN 'SELL' "
            f"WHEN {price} <= {p}lower THEN 'BUY' ELSE 'HOLD' END")


_STATS = ("count(p) AS n, CASE WHEN min(p) = max(p) THEN min(p) ELSE avg(p) END AS mean, "
          "CASE WHEN count(p) < 2 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE stddev_samp(p) END AS sd")

# Distinct records, split and parsed; ``ticks`` are the valid ones.
_RECORDS = f"""records AS (
    SELECT msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, any_value(msg_value) AS msg_value
    FROM tick_messages GROUP BY msg_partition, msg_offset
), split AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN []::VARCHAR[] ELSE string_split(msg_value, ',') END AS parts
    FROM records
), fields AS (
    SELECT msg_partition, msg_offset, msg_ts, msg_value, parts[1] AS key, parts[2] AS ticker, parts[3] AS timeissued,
           {_trim('parts[4]')} AS price_text, {_usable('parts[4]')} AS v, len(parts) AS nparts,
           floor(epoch_us(msg_ts) / 2000000)::BIGINT AS batch_id,
           CAST(timezone('UTC', msg_ts) AS DATE) AS day
    FROM split
), rec AS (
    SELECT *, CASE WHEN nparts < 4 THEN 'too_few_fields' WHEN v IS NULL THEN 'bad_price' END AS error,
           CASE WHEN nparts >= 4 THEN v END AS price
    FROM fields
), ticks AS (
    SELECT * FROM rec WHERE error IS NULL
)"""

# History rows with a usable price ``p``; the 14 newest per ticker; their bands.
_HISTORY = f"""hist AS (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued, PRICE_INFO.price AS price,
           {_usable('PRICE_INFO.price')} AS p
    FROM price_history
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS rank
    FROM hist WHERE ticker IS NOT NULL
), bands AS (
    SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper
    FROM (SELECT ticker, {_STATS} FROM ranked WHERE rank <= 14 GROUP BY ticker)
)"""

_SCORED = f"""scored AS (
    SELECT k.*, b.n, b.mean, b.sd, b.lower, b.upper, {_signal('k.price', 'b.')} AS signal
    FROM ticks k LEFT JOIN bands b ON k.ticker = b.ticker
)"""

_TICK_COLS = "msg_partition, msg_offset, key, ticker, timeissued, price"
_BAND_COLS = "n, mean, sd, lower, upper"
_SIGNALS = "('SELL', 'BUY', 'BOTH')"

# The band of each valid tick from the 14 newest history rows issued strictly before it.
_ASOF = f"""candidates AS (
    SELECT k.msg_partition, k.msg_offset, h.p,
           row_number() OVER (PARTITION BY k.msg_partition, k.msg_offset
                              ORDER BY h.timeissued DESC, h.rowkey DESC) AS r
    FROM ticks k JOIN hist h ON h.ticker = k.ticker AND h.timeissued IS NOT NULL AND h.timeissued < k.timeissued
), asof_stats AS (
    SELECT msg_partition, msg_offset, {_STATS} FROM candidates WHERE r <= 14 GROUP BY msg_partition, msg_offset
), asof_rows AS (
    SELECT k.msg_partition, k.msg_offset, k.key, k.ticker, k.timeissued, k.price, coalesce(s.n, 0) AS n,
           s.mean, s.sd, s.mean - 1.645 * s.sd AS lower, s.mean + 1.645 * s.sd AS upper
    FROM ticks k LEFT JOIN asof_stats s USING (msg_partition, msg_offset)
), asof_scored AS (
    SELECT *, {_signal('price')} AS signal FROM asof_rows
)"""

# Each usable history price with the band of the 14 rows of its ticker before it.
_ROLLING = f"""framed AS (
    SELECT rowkey, ticker, timeissued, p,
           count(p) OVER w AS cnt, avg(p) OVER w AS a, stddev_samp(p) OVER w AS s,
           min(p) OVER w AS lo, max(p) OVER w AS hi
    FROM hist WHERE ticker IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY timeissued ASC NULLS FIRST, rowkey ASC
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), rolling AS (
    SELECT rowkey, ticker, timeissued, p AS price, cnt AS n,
           CASE WHEN lo = hi THEN lo ELSE a END AS mean,
           CASE WHEN cnt < 2 THEN NULL WHEN lo = hi THEN 0.0 ELSE s END AS sd
    FROM framed WHERE p IS NOT NULL
), backtest AS (
    SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper,
           {_signal('price')} AS signal
    FROM rolling
)"""

_SIGNAL_COUNTS = ", ".join(f"count_if(signal = '{s}') AS {s.lower()}"
                           for s in ("SELL", "BUY", "BOTH", "HOLD", "NO_BAND", "NO_HISTORY"))


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


TICK_REJECTS = _with(_RECORDS) + """
SELECT msg_partition, msg_offset, msg_ts, msg_value, error FROM rec WHERE error IS NOT NULL"""

DEDUP_TICKS = _with(_RECORDS) + """
SELECT key, msg_partition, msg_offset, msg_ts, ticker, timeissued, price FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY msg_ts, msg_partition, msg_offset) AS r FROM ticks
) WHERE r = 1"""

REDELIVERY_REPORT = _with(_RECORDS) + """
SELECT key, count(*) AS deliveries, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(DISTINCT msg_value) AS distinct_values
FROM ticks GROUP BY key HAVING count(*) >= 2"""

HISTORY_SCAN = """
SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued, PRICE_INFO.price AS price
FROM price_history"""

TICKER_FILTER = """
SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued, PRICE_INFO.price AS price
FROM price_history WHERE PRICE_INFO.ticker = 'QZV'"""

TICKER_HISTORY = _with(_HISTORY) + """
SELECT rowkey, ticker, timeissued, price, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 14 AND ticker = 'QZV'"""

TICKER_STATS = _with(_HISTORY) + """
SELECT ticker, n, mean, sd FROM bands"""

BANDS_AS_OF = f"""
WITH hist AS (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued,
           {_usable('PRICE_INFO.price')} AS p
    FROM price_history
    WHERE PRICE_INFO.ticker IS NOT NULL AND PRICE_INFO.timeissued IS NOT NULL
      AND PRICE_INFO.timeissued < '2026-03-16T07:00:00'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timeissued DESC, rowkey DESC) AS rank FROM hist
)
SELECT ticker, n, mean, sd, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper
FROM (SELECT ticker, {_STATS} FROM ranked WHERE rank <= 14 GROUP BY ticker)"""

FLAT_TICKERS = _with(_HISTORY) + """
SELECT ticker, n, mean FROM bands WHERE sd = 0"""

# Issue times in either stored form, read as UTC; null for any other text.
_ISSUED = """CASE WHEN regexp_full_match(timeissued, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9:]{8}| [0-9:]{8}\\.[0-9]{3})')
    THEN TRY_CAST(timeissued || '+00' AS TIMESTAMPTZ) END"""

MINUTE_BARS = _with(_RECORDS) + f"""
SELECT ticker, date_trunc('minute', issued) AS minute, first(price ORDER BY issued, msg_ts, msg_partition, msg_offset) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY issued, msg_ts, msg_partition, msg_offset) AS close,
       count(*) AS ticks
FROM (
    SELECT *, {_ISSUED} AS issued, row_number() OVER (PARTITION BY key ORDER BY msg_ts, msg_partition, msg_offset) AS r
    FROM ticks
) WHERE r = 1 AND issued IS NOT NULL GROUP BY ticker, date_trunc('minute', issued)"""

HISTORY_CLEANUP = _with(_HISTORY) + f"""
SELECT min(rowkey) AS rowkey, ticker, any_value({_ISSUED}) AS issued_ts, any_value(p) AS price
FROM hist WHERE ticker IS NOT NULL AND p IS NOT NULL AND {_ISSUED} IS NOT NULL
GROUP BY ticker, timeissued, hist.price"""

SIGNAL_TRADES = _with(_HISTORY, _ROLLING) + """
SELECT rowkey, ticker, signal AS side, timeissued AS open_time, price AS open_price,
       lead(rowkey) OVER w AS close_rowkey, lead(timeissued) OVER w AS close_time, lead(price) OVER w AS close_price,
       CASE signal WHEN 'BUY' THEN lead(price) OVER w - price ELSE price - lead(price) OVER w END AS gain
FROM (
    SELECT *, lag(signal) OVER (PARTITION BY ticker ORDER BY timeissued NULLS FIRST, rowkey) AS before
    FROM backtest WHERE signal IN ('SELL', 'BUY')
) WHERE signal IS DISTINCT FROM before
WINDOW w AS (PARTITION BY ticker ORDER BY timeissued NULLS FIRST, rowkey)"""

# The batches whose logged offset range holds a record.
_READ = """reads AS (
    SELECT DISTINCT o.batch_id, m.msg_partition, m.msg_offset, m.msg_ts
    FROM tick_messages m JOIN batch_offsets o
      ON m.msg_partition = o.msg_partition AND m.msg_offset >= o.from_offset AND m.msg_offset < o.until_offset
)"""

TRIGGER_LAG_REPORT = _with(_READ) + """
SELECT b.batch_id, b.processed_ts, count(r.msg_offset) AS records, max(r.msg_ts) AS newest_ts,
       (epoch_us(b.processed_ts) - epoch_us(max(r.msg_ts))) / 1000000.0::DOUBLE AS lag_seconds,
       epoch_us(b.processed_ts) - epoch_us(max(r.msg_ts)) <= 2000000 AS keeps_up
FROM (SELECT batch_id, min(processed_ts) AS processed_ts FROM batch_offsets GROUP BY batch_id) b
LEFT JOIN reads r ON r.batch_id = b.batch_id GROUP BY b.batch_id, b.processed_ts"""

SIGNAL_DELIVERY_AUDIT = _with(_RECORDS, _HISTORY, _SCORED, _READ) + f"""
SELECT *, CASE WHEN batches = 0 THEN 'missed' WHEN acks = 0 THEN 'unacknowledged' WHEN writes = 1 THEN 'once'
               ELSE 'repeated' END AS status
FROM (
    SELECT s.msg_partition, s.msg_offset, s.key, s.ticker, s.signal, count(DISTINCT r.batch_id) AS batches,
           count(DISTINCT w.write_id) AS writes, count(DISTINCT CASE WHEN w.ack_ts IS NOT NULL THEN w.write_id END) AS acks
    FROM scored s LEFT JOIN reads r USING (msg_partition, msg_offset) LEFT JOIN sink_writes w ON w.batch_id = r.batch_id
    WHERE s.signal IN {_SIGNALS} GROUP BY ALL
)"""

STORE_RECONCILIATION = _with(_HISTORY) + """
SELECT _id, key, CASE WHEN key IS NULL THEN 'no_key' WHEN NOT found THEN 'no_source'
                      WHEN ticker_agrees AND time_agrees AND price_agrees THEN 'same' ELSE 'changed' END AS status,
       ticker_agrees, time_agrees, price_agrees
FROM (
    SELECT d._id, d.priceInfo.key AS key, h.rowkey IS NOT NULL AS found,
           CASE WHEN found THEN d.priceInfo.ticker IS NOT DISTINCT FROM h.ticker END AS ticker_agrees,
           CASE WHEN found THEN d.priceInfo.timeissued IS NOT DISTINCT FROM h.timeissued END AS time_agrees,
           CASE WHEN found THEN CASE WHEN isfinite(d.priceInfo.price) THEN d.priceInfo.price END
                                IS NOT DISTINCT FROM h.p END AS price_agrees
    FROM price_documents d LEFT JOIN hist h ON h.rowkey = d.priceInfo.key
)"""

LAST_PRICE = _with(_HISTORY) + """
SELECT ticker, rowkey, timeissued, p AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS r
    FROM hist WHERE ticker IS NOT NULL AND p IS NOT NULL
) WHERE r = 1"""

BAND_LOOKUP = _with(_RECORDS, _HISTORY) + f"""
SELECT k.msg_partition, k.msg_offset, k.key, k.ticker, k.timeissued, k.price,
       b.n, b.mean, b.sd, b.lower, b.upper
FROM ticks k LEFT JOIN bands b ON k.ticker = b.ticker"""

CLASSIFY_SIGNALS_FLOAT32 = _with(_RECORDS, _HISTORY) + f"""
SELECT k.msg_partition, k.msg_offset, k.key, k.ticker, k.timeissued, k.price,
       b.n, b.mean, b.sd, b.lower, b.upper,
       {_signal('CAST(CAST(k.price AS FLOAT) AS DOUBLE)', 'b.')} AS signal
FROM ticks k LEFT JOIN bands b ON k.ticker = b.ticker"""

HIGH_VALUE_TICKS = _with(_RECORDS, _HISTORY, _SCORED) + f"""
SELECT {_TICK_COLS}, {_BAND_COLS}, signal FROM scored WHERE signal IN {_SIGNALS}"""


def _money(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN '-' ELSE '' END || '£' || format('{{:,.2f}}', abs({x}))"


_ALERTS = f"""alerts AS (
    SELECT msg_partition, msg_offset, key, ticker, 'SELL' AS side, price, upper AS threshold,
           '*** price for ticker ' || ticker || ' is ' || {_money('price')} || ' >= ' || {_money('upper')}
           || ' SELL ***' AS message, batch_id
    FROM scored WHERE signal IN ('SELL', 'BOTH')
    UNION ALL
    SELECT msg_partition, msg_offset, key, ticker, 'BUY' AS side, price, lower AS threshold,
           '*** price for ticker ' || ticker || ' is ' || {_money('price')} || ' <= ' || {_money('lower')}
           || ' BUY ***' AS message, batch_id
    FROM scored WHERE signal IN ('BUY', 'BOTH')
)"""

ALERT_MESSAGES = _with(_RECORDS, _HISTORY, _SCORED, _ALERTS) + """
SELECT msg_partition, msg_offset, key, ticker, side, price, threshold, message FROM alerts"""

ALERT_SINK = _with(_RECORDS, _HISTORY, _SCORED, _ALERTS) + """
SELECT batch_id, msg_partition, msg_offset, key, ticker, side, price, threshold, message FROM alerts"""

TICK_ZSCORES = _with(_RECORDS, _HISTORY) + """
SELECT k.msg_partition, k.msg_offset, k.ticker, k.price, b.mean, b.sd, (k.price - b.mean) / b.sd AS zscore
FROM ticks k JOIN bands b ON k.ticker = b.ticker WHERE b.sd > 0"""

OPERATION_STAMP = _with(_RECORDS) + """
SELECT msg_partition, msg_offset, batch_id, CAST(1 AS INTEGER) AS op_type, CAST(batch_id * 2000 AS VARCHAR) AS op_time
FROM rec"""

_DOCUMENT = ("struct_pack(key := {p}key, ticker := {p}ticker, timeissued := {p}timeissued, price := {p}price, "
             "currency := 'GBP') AS priceInfo, "
             "struct_pack(op_type := CAST(1 AS INTEGER), op_time := CAST({p}batch_id * 2000 AS VARCHAR)) AS operation")

PRICE_DOCUMENTS = _with(_RECORDS) + f"""
SELECT msg_partition, msg_offset, batch_id, {_DOCUMENT.format(p='')} FROM ticks"""

LARGEST_BATCHES = _with(_RECORDS) + """
SELECT CAST(rank AS INTEGER) AS rank, batch_id, records FROM (
    SELECT batch_id, records, row_number() OVER (ORDER BY records DESC, batch_id ASC) AS rank
    FROM (SELECT batch_id, count(*) AS records FROM rec GROUP BY batch_id)
) WHERE rank <= 20"""

ASOF_SIGNALS = _with(_RECORDS, _HISTORY, _ASOF) + """
SELECT * FROM asof_scored"""

LOOKAHEAD_SIGNAL_DIFF = _with(_RECORDS, _HISTORY, _SCORED, _ASOF) + """
SELECT s.msg_partition, s.msg_offset, s.ticker, s.timeissued, s.signal AS signal_now, a.signal AS signal_asof
FROM scored s JOIN asof_scored a USING (msg_partition, msg_offset) WHERE s.signal <> a.signal"""

BACKTEST_SIGNALS = _with(_HISTORY, _ROLLING) + """
SELECT rowkey, ticker, timeissued, price, n, mean, sd, lower, upper, signal FROM backtest"""

BACKTEST_SUMMARY_BY_TICKER = _with(_HISTORY, _ROLLING) + f"""
SELECT ticker, count(*) AS rows, {_SIGNAL_COUNTS},
       CAST(count_if(signal IN {_SIGNALS}) AS DOUBLE) / count(*) AS signal_rate
FROM backtest GROUP BY ticker"""

HISTORY_QUALITY = _with(_HISTORY) + """
SELECT ticker, count(*) AS rows, count(p) AS usable, count_if(price IS NULL) AS null_price,
       count_if(price IS NOT NULL AND p IS NULL) AS bad_price, count_if(timeissued IS NULL) AS null_time
FROM hist GROUP BY ticker"""

HISTORY_DUPLICATES = _with(_HISTORY) + """
SELECT ticker, timeissued, price, count(*) AS copies, list(rowkey ORDER BY rowkey) AS rowkeys
FROM hist GROUP BY ticker, timeissued, price HAVING count(*) >= 2"""

HISTORY_DAILY_STATS = _with(_HISTORY) + f"""
SELECT ticker, substr(timeissued, 1, 10) AS day, count(*) AS rows, count(p) AS usable,
       CASE WHEN min(p) = max(p) THEN min(p) ELSE avg(p) END AS mean,
       CASE WHEN count(p) < 2 THEN NULL WHEN min(p) = max(p) THEN 0.0 ELSE stddev_samp(p) END AS sd,
       min(p) AS min_price, max(p) AS max_price
FROM hist WHERE ticker IS NOT NULL AND timeissued IS NOT NULL
GROUP BY ticker, substr(timeissued, 1, 10)"""

DOCUMENT_SCAN = """
SELECT _id, priceInfo, operation FROM price_documents"""

DOCUMENT_COUNT = """
SELECT count(*) AS documents FROM price_documents"""

DOCUMENT_FILTER = """
SELECT _id, priceInfo, operation FROM price_documents WHERE contains(priceInfo.ticker, 'QZV')"""

FLAT_DOCUMENTS = """
SELECT _id, priceInfo.key AS key, priceInfo.ticker AS ticker, priceInfo.timeissued AS timeissued,
       priceInfo.price AS price, priceInfo.currency AS currency, operation.op_type AS op_type,
       operation.op_time AS op_time
FROM price_documents"""

DOCUMENT_DUPLICATES = """
SELECT priceInfo.key AS key, count(*) AS copies, count(DISTINCT operation.op_time) AS op_times
FROM price_documents WHERE priceInfo.key IS NOT NULL GROUP BY priceInfo.key HAVING count(*) >= 2"""

DOCUMENT_BATCHES = """
SELECT operation.op_time AS op_time, count(*) AS documents, count(DISTINCT priceInfo.key) AS keys,
       count(DISTINCT priceInfo.ticker) AS tickers
FROM price_documents GROUP BY operation.op_time"""

DOCUMENT_TICKER_SUMMARY = """
SELECT priceInfo.ticker AS ticker, count(*) AS documents, count(DISTINCT priceInfo.key) AS keys,
       min(TRY_CAST(operation.op_time AS BIGINT)) AS first_op_ms, max(TRY_CAST(operation.op_time AS BIGINT)) AS last_op_ms
FROM price_documents WHERE priceInfo.ticker IS NOT NULL GROUP BY priceInfo.ticker"""

_ISSUED = """issued AS (
    SELECT *, CASE
        WHEN regexp_full_match(timeissued, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(timeissued, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(timeissued, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{3}')
            THEN try_strptime(timeissued, '%Y-%m-%d %H:%M:%S.%g') END AS issue
    FROM ticks
)"""

LATE_TICKS = _with(_RECORDS, _ISSUED) + """
SELECT msg_partition, msg_offset, ticker, timeissued, msg_ts, lag_seconds FROM (
    SELECT *, (epoch_us(msg_ts) - epoch_us(issue)) / 1e6 AS lag_seconds FROM issued WHERE issue IS NOT NULL
) WHERE lag_seconds > 60"""

TICKER_ACTIVITY = _with(_RECORDS) + """
SELECT ticker, count(*) AS ticks, count(*) / sum(count(*)) OVER () AS share, count(DISTINCT key) AS distinct_keys
FROM ticks GROUP BY ticker"""

REJECT_SUMMARY = _with(_RECORDS) + """
SELECT day, error, count(*) AS records FROM rec WHERE error IS NOT NULL GROUP BY day, error"""

SIGNAL_SUMMARY_BY_TICKER = _with(_RECORDS, _HISTORY, _SCORED) + f"""
SELECT ticker, count(*) AS ticks, {_SIGNAL_COUNTS} FROM scored GROUP BY ticker"""

SIGNAL_SUMMARY_BY_DAY = _with(_RECORDS, _HISTORY, _SCORED) + f"""
SELECT s.*, coalesce(r.rejects, 0) AS rejects
FROM (SELECT day, count(*) AS ticks, {_SIGNAL_COUNTS} FROM scored GROUP BY day) s
LEFT JOIN (SELECT day, count(*) AS rejects FROM rec WHERE error IS NOT NULL GROUP BY day) r USING (day)"""

TOP_SIGNALLING_TICKERS = _with(_RECORDS, _HISTORY, _SCORED) + f"""
SELECT CAST(rank AS INTEGER) AS rank, ticker, signals FROM (
    SELECT ticker, signals, row_number() OVER (ORDER BY signals DESC, ticker ASC) AS rank
    FROM (SELECT ticker, count(*) AS signals FROM scored WHERE signal IN {_SIGNALS} GROUP BY ticker)
) WHERE rank <= 20"""

TICKER_COVERAGE = _with(_RECORDS, _HISTORY) + """
SELECT ticker, coalesce(t.ticks, 0) AS ticks, coalesce(h.history_rows, 0) AS history_rows,
       coalesce(b.n, 0) AS usable,
       CASE WHEN coalesce(b.n, 0) >= 2 THEN 'band' WHEN b.n = 1 THEN 'one_price'
            WHEN coalesce(t.ticks, 0) > 0 THEN 'no_history' ELSE 'idle' END AS status
FROM (SELECT ticker, count(*) AS ticks FROM ticks GROUP BY ticker) t
FULL JOIN (SELECT ticker, count(*) AS history_rows FROM hist WHERE ticker IS NOT NULL GROUP BY ticker) h USING (ticker)
LEFT JOIN bands b USING (ticker)"""

TICKER_CONTAINMENT = _with(_RECORDS) + """
SELECT i.ticker AS inner, o.ticker AS outer, o.ticks AS outer_ticks
FROM (SELECT DISTINCT ticker FROM ticks WHERE ticker <> '') i
JOIN (SELECT ticker, count(*) AS ticks FROM ticks WHERE ticker <> '' GROUP BY ticker) o
  ON contains(o.ticker, i.ticker) AND o.ticker <> i.ticker"""

_BATCH_DOCS = f"""exact_docs AS (
    SELECT s.batch_id, s.msg_partition, s.msg_offset FROM scored s
    WHERE EXISTS (SELECT 1 FROM scored g WHERE g.batch_id = s.batch_id AND g.ticker = s.ticker
                                          AND g.signal IN {_SIGNALS})
), literal_docs AS (
    SELECT d.batch_id FROM scored s JOIN scored d ON s.batch_id = d.batch_id AND contains(d.ticker, s.ticker)
    WHERE s.signal IN {_SIGNALS}
)"""

BATCH_PROFILE = _with(_RECORDS, _HISTORY, _SCORED, _BATCH_DOCS) + f"""
SELECT r.batch_id, make_timestamp(r.batch_id * 2000000) AS batch_start, r.records, r.valid, r.rejected,
       coalesce(s.tickers, 0) AS tickers, coalesce(s.signals, 0) AS signals,
       coalesce(e.documents, 0) AS documents, coalesce(l.literal_documents, 0) AS literal_documents
FROM (SELECT batch_id, count(*) AS records, count_if(error IS NULL) AS valid, count_if(error IS NOT NULL) AS rejected
      FROM rec GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(DISTINCT ticker) AS tickers, count_if(signal IN {_SIGNALS}) AS signals
           FROM scored GROUP BY batch_id) s USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS documents FROM exact_docs GROUP BY batch_id) e USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS literal_documents FROM literal_docs GROUP BY batch_id) l USING (batch_id)"""

BAND_PARAMETER_SWEEP = _with(_RECORDS) + f""",
hist AS (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued,
           {_usable('PRICE_INFO.price')} AS p
    FROM price_history WHERE PRICE_INFO.ticker IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS rank
    FROM hist
), grid AS (
    SELECT * FROM (VALUES (7), (14), (28)) l(lookback), (VALUES (1.282), (1.645), (1.96), (2.576)) z(z)
), stats AS (
    SELECT lookback, ticker, {_STATS}
    FROM ranked JOIN (VALUES (7), (14), (28)) l(lookback) ON rank <= lookback GROUP BY lookback, ticker
), scored AS (
    SELECT g.lookback, g.z, k.price, s.n, s.sd, s.mean - g.z * s.sd AS lower, s.mean + g.z * s.sd AS upper
    FROM ticks k JOIN grid g ON TRUE LEFT JOIN stats s ON s.ticker = k.ticker AND s.lookback = g.lookback
)
SELECT CAST(lookback AS INTEGER) AS lookback, CAST(z AS DOUBLE) AS z, count(*) AS ticks, {_SIGNAL_COUNTS}
FROM (SELECT *, {_signal('price')} AS signal FROM scored) GROUP BY lookback, z"""

DOWNTIME_BACKFILL = _with(_RECORDS, _HISTORY, _SCORED) + f"""
SELECT {_TICK_COLS}, {_BAND_COLS}, signal FROM scored
WHERE signal IN {_SIGNALS}
  AND msg_ts >= TIMESTAMPTZ '2026-03-18 00:00:00+00' AND msg_ts < TIMESTAMPTZ '2026-03-18 06:00:00+00'"""

TICK_STREAM = _with(_RECORDS) + """
SELECT msg_partition, msg_offset, msg_ts, msg_value FROM records"""

HISTORY_UPSERT = _with(_RECORDS) + """,
latest AS (
    SELECT key AS rowkey, struct_pack(ticker := ticker, timeissued := timeissued, price := price_text) AS PRICE_INFO
    FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY msg_ts DESC, msg_offset DESC, msg_partition DESC) AS r
          FROM ticks) WHERE r = 1
)
SELECT * FROM latest
UNION ALL
SELECT rowkey, PRICE_INFO FROM price_history WHERE rowkey NOT IN (SELECT rowkey FROM latest)"""

DOCUMENT_UPSERT = _with(_RECORDS, _HISTORY, _SCORED) + f""",
exact_docs AS (
    SELECT s.* FROM scored s
    WHERE EXISTS (SELECT 1 FROM scored g WHERE g.batch_id = s.batch_id AND g.ticker = s.ticker
                                          AND g.signal IN {_SIGNALS})
), latest AS (
    SELECT key AS _id, {_DOCUMENT.format(p='')}
    FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_id DESC, msg_offset DESC, msg_partition DESC) AS r
          FROM exact_docs) WHERE r = 1
)
SELECT * FROM latest
UNION ALL
SELECT _id, priceInfo, operation FROM price_documents
WHERE priceInfo.key IS NULL OR priceInfo.key NOT IN (SELECT _id FROM latest)"""

DAILY_BANDS = _with(_HISTORY) + f""",
days AS (
    SELECT DISTINCT ticker, substr(timeissued, 1, 10) AS day FROM hist
    WHERE ticker IS NOT NULL AND timeissued IS NOT NULL AND try_strptime(substr(timeissued, 1, 10), '%Y-%m-%d') IS NOT NULL
), probes AS (
    SELECT ticker, day, strftime(CAST(day AS DATE) + 1, '%Y-%m-%d') AS until FROM days
), candidates AS (
    SELECT d.ticker, d.day, h.p,
           row_number() OVER (PARTITION BY d.ticker, d.day ORDER BY h.timeissued DESC, h.rowkey DESC) AS r
    FROM probes d JOIN hist h ON h.ticker = d.ticker AND h.timeissued IS NOT NULL AND h.timeissued < d.until
), stats AS (
    SELECT ticker, day, {_STATS} FROM candidates WHERE r <= 14 GROUP BY ticker, day
), banded AS (
    SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper FROM stats
)
SELECT ticker, day, n, mean, sd, lower, upper,
       mean - lag(mean) OVER (PARTITION BY ticker ORDER BY day) AS mean_change,
       (upper - lower) - lag(upper - lower) OVER (PARTITION BY ticker ORDER BY day) AS width_change
FROM banded"""

OFFSET_GAPS = """
WITH reads AS (
    SELECT DISTINCT msg_partition, batch_id, from_offset, until_offset FROM batch_offsets WHERE from_offset < until_offset
), points AS (
    SELECT DISTINCT msg_partition, unnest([from_offset, until_offset]) AS a FROM reads
), pieces AS (
    SELECT msg_partition, a, lead(a) OVER (PARTITION BY msg_partition ORDER BY a) AS b FROM points
), counted AS (
    SELECT p.msg_partition, a, b, count(r.batch_id) AS reads
    FROM pieces p LEFT JOIN reads r ON r.msg_partition = p.msg_partition AND r.from_offset <= a AND r.until_offset >= b
    WHERE b IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, a - sum(b - a) OVER (PARTITION BY msg_partition, reads ORDER BY a) + b - a AS run FROM counted
)
SELECT msg_partition, min(a) AS from_offset, max(b) AS until_offset, reads
FROM runs WHERE reads <> 1 GROUP BY msg_partition, reads, run"""

DECAYED_BANDS = _with(_HISTORY) + """,
placed AS (
    SELECT rowkey, ticker, timeissued, p, row_number() OVER (PARTITION BY ticker ORDER BY timeissued ASC NULLS FIRST, rowkey) AS i
    FROM hist WHERE ticker IS NOT NULL
), earlier AS (
    SELECT a.rowkey, a.ticker, a.timeissued, a.p AS price, b.p AS x, power(13.0 / 15, a.i - b.i - 1) AS w
    FROM placed a LEFT JOIN placed b ON b.ticker = a.ticker AND b.i < a.i AND b.p IS NOT NULL WHERE a.p IS NOT NULL
), means AS (
    SELECT *, sum(w * x) OVER (PARTITION BY rowkey) / sum(w) OVER (PARTITION BY rowkey) AS m FROM earlier
), stats AS (
    SELECT rowkey, ticker, timeissued, price, count(x) AS n,
           CASE WHEN min(x) = max(x) THEN min(x) ELSE any_value(m) END AS mean,
           CASE WHEN count(x) < 2 THEN NULL WHEN min(x) = max(x) THEN 0
                ELSE sqrt(sum(w * (x - m) * (x - m)) / (sum(w) - sum(w * w) / sum(w))) END AS sd
    FROM means GROUP BY rowkey, ticker, timeissued, price
)
SELECT *, mean - 1.645 * sd AS lower, mean + 1.645 * sd AS upper FROM stats"""

MISTYPED_TICKERS = _with(_RECORDS, _HISTORY) + """,
known AS (SELECT ticker AS known_ticker, count(*) AS history_rows FROM hist WHERE ticker IS NOT NULL GROUP BY ticker),
flow AS (SELECT ticker, count(*) AS ticks FROM ticks GROUP BY ticker)
SELECT ticker, known_ticker, ticks, history_rows FROM flow, known
WHERE ticker NOT IN (SELECT known_ticker FROM known) AND levenshtein(ticker, known_ticker) = 1"""

TICK_BURSTS = _with(_RECORDS) + """,
kept AS (
    SELECT ticker, price, msg_ts,
           CASE WHEN regexp_full_match(timeissued, '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}| \\d{2}:\\d{2}:\\d{2}\\.\\d{3})')
                THEN TRY_CAST(replace(timeissued, 'T', ' ') AS TIMESTAMP) END AS t
    FROM ticks QUALIFY row_number() OVER (PARTITION BY key ORDER BY msg_ts, msg_partition, msg_offset) = 1
), timely AS (
    SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 10 SECOND, true) AS first
    FROM kept WHERE t IS NOT NULL AND epoch_us(msg_ts) - epoch_us(t) <= 60000000 WINDOW w AS (PARTITION BY ticker ORDER BY t)
), runs AS (
    SELECT *, sum(CAST(first AS INT)) OVER (PARTITION BY ticker ORDER BY t, first DESC ROWS UNBOUNDED PRECEDING) AS run FROM timely
)
SELECT ticker, min(t) AS start_ts, max(t) AS end_ts, count(*) AS ticks, min(price) AS low, max(price) AS high
FROM runs GROUP BY ticker, run HAVING count(*) > 1"""

# The common table expressions of parsed records (``rec``) and valid ticks
# (``ticks``), for statements of other facts about the feed.
WITH_TICKS = _with(_RECORDS)

LOST_TICK_RECOVERY = _with(_RECORDS, _HISTORY, _SCORED, _BATCH_DOCS, _READ) + f""",
seen AS (
    SELECT r.msg_partition, r.msg_offset, count(w.ack_ts) AS acks
    FROM reads r LEFT JOIN sink_writes w ON w.batch_id = r.batch_id GROUP BY ALL
)
SELECT s.msg_partition, s.msg_offset, CASE WHEN n.acks IS NULL THEN 'missed' ELSE 'unacknowledged' END AS reason,
       {_DOCUMENT.format(p='s.')}
FROM scored s JOIN exact_docs e USING (msg_partition, msg_offset) LEFT JOIN seen n USING (msg_partition, msg_offset)
WHERE coalesce(n.acks, 0) = 0"""

RATE_CAP_SWEEP = """
WITH arrived AS (
    SELECT b, count(*) AS records
    FROM (SELECT DISTINCT msg_partition, msg_offset, floor(epoch_us(msg_ts) / 2000000)::BIGINT AS b FROM tick_messages) GROUP BY b
), intervals AS (
    SELECT i.b, coalesce(a.records, 0) AS records
    FROM (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM arrived) i LEFT JOIN arrived a USING (b)
), caps AS (
    SELECT percent, CAST((percent * sum(records) + 100 * count(*) - 1) // (100 * count(*)) AS BIGINT) AS cap
    FROM intervals, (SELECT unnest([100, 125, 150, 200, 300, 500]) AS percent) GROUP BY percent
), surplus AS (
    SELECT percent, cap, b, sum(records - cap) OVER (PARTITION BY percent ORDER BY b) AS s FROM intervals, caps
), waiting AS (
    SELECT percent, cap, s - least(0, min(s) OVER (PARTITION BY percent ORDER BY b)) AS w FROM surplus
)
SELECT percent, cap, max(w)::BIGINT AS max_backlog, count_if(w > 0)::BIGINT AS late_intervals,
       (2 * max((w + cap - 1) // cap))::BIGINT AS max_delay_seconds
FROM waiting GROUP BY percent, cap"""

CO_MOVING_TICKERS = _with(_HISTORY) + """,
closes AS (
    SELECT ticker, substr(timeissued, 1, 10) AS day, arg_max(p, (timeissued, rowkey)) AS close
    FROM hist WHERE ticker IS NOT NULL AND timeissued IS NOT NULL AND p IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT ticker, day, close - lag(close) OVER (PARTITION BY ticker ORDER BY day) AS change FROM closes
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
    FROM changes a JOIN changes b ON a.day = b.day AND a.ticker < b.ticker
    WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL
)
SELECT * FROM pairs WHERE days >= 14 AND correlation >= 0.7"""
