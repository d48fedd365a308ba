"""Plain-SQL statements of what some queries return, for checking them.

Each constant is DuckDB SQL over the tables registered as views under their
own names (txn_history, alert_docs, alert_feed).  They state results the slow,
obvious way (correlated subqueries, full sorts) and are meant for small test
data only.
"""

# high_amount_rule: amount strictly above 5000.
HIGH_AMOUNT_FLAGS = """
SELECT transaction_id, amount, amount > 5000.0 AS high_amount
FROM txn_history
"""

# velocity_counts: distinct earlier ids of the customer in (t - 60 s, t), ties by id.
EARLIER_TRANSACTIONS_60S = """
WITH u AS (SELECT DISTINCT customer_id, "timestamp", transaction_id FROM txn_history
           WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL AND transaction_id IS NOT NULL)
SELECT h.transaction_id, h.customer_id, h."timestamp",
       CASE WHEN h.customer_id IS NULL OR h."timestamp" IS NULL THEN NULL ELSE
       CAST((SELECT count(DISTINCT u.transaction_id) FROM u
             WHERE u.customer_id = h.customer_id
               AND ((u."timestamp" > h."timestamp" - 60000 AND u."timestamp" < h."timestamp")
                    OR (u."timestamp" = h."timestamp" AND u.transaction_id < h.transaction_id))) AS INTEGER) END
       AS recent_60s
FROM txn_history h
"""

# velocity_rule: five or more earlier transactions in 60 s.
VELOCITY_FLAGS = f"""
SELECT transaction_id, customer_id, "timestamp", recent_60s >= 5 AS velocity_flag
FROM ({EARLIER_TRANSACTIONS_60S}) c
"""

# alert_count: documents and distinct transactions in the store.
ALERT_STORE_COUNTS = """
SELECT count(*) AS n_documents, count(DISTINCT transaction_id) AS n_transactions FROM alert_docs
"""

# alert_dedup: per transaction, the document with the earliest processed_at, then smallest _id.
FIRST_WRITTEN_ALERTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY processed_at, _id) AS rn FROM alert_docs)
WHERE rn = 1
"""

# alert_preview: first five documents by event time, id, document id; NULLs last.
FIRST_FIVE_ALERTS = """
SELECT * FROM alert_docs
ORDER BY transaction_time ASC NULLS LAST, transaction_id ASC NULLS LAST, _id ASC NULLS LAST
LIMIT 5
"""

# alert_feed_preview: first five topic messages by time, partition, offset, as text.
FIRST_FIVE_FEED_MESSAGES = """
SELECT "partition", "offset", "timestamp", decode("value") AS "value" FROM alert_feed
ORDER BY "timestamp", "partition", "offset"
LIMIT 5
"""

# alert_sink_reconciliation: rows per transaction id in the store and on the topic.
ALERT_SINK_PRESENCE = """
WITH feed AS (
  SELECT CASE WHEN json_valid(t) AND try(json_type(t)) = 'OBJECT' THEN try(json_extract_string(t, '$.transaction_id'))
         END AS transaction_id
  FROM (SELECT try(decode("value")) AS t FROM alert_feed)),
d AS (SELECT transaction_id, count(*) AS n FROM alert_docs WHERE transaction_id IS NOT NULL GROUP BY 1),
f AS (SELECT transaction_id, count(*) AS n FROM feed WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT coalesce(d.transaction_id, f.transaction_id) AS transaction_id,
       coalesce(d.n, 0) AS n_docs, coalesce(f.n, 0) AS n_feed,
       CASE WHEN d.n IS NOT NULL AND f.n IS NOT NULL THEN 'both'
            WHEN d.n IS NOT NULL THEN 'docs_only' ELSE 'feed_only' END AS status
FROM d FULL OUTER JOIN f ON d.transaction_id = f.transaction_id
"""

# fraud_rate_summary: messages, V2 messages (objects with an is_fraud key), V2 messages flagged true, and
# 100 * frauds / max(V2, 1) to one decimal, halves away from zero.
FRAUD_RATE_OVER_V2 = """
WITH m AS (SELECT try(decode("value")) AS t FROM txn_messages),
o AS (SELECT CASE WHEN json_valid(t) THEN try(json_type(t)) = 'OBJECT' ELSE false END AS is_object, t FROM m),
v AS (SELECT CASE WHEN is_object THEN list_contains(try(json_keys(t)), 'is_fraud') END AS v2,
             CASE WHEN is_object THEN try(json_extract(t, '$.is_fraud'))::VARCHAR = 'true' END AS flagged
      FROM o)
SELECT count(*) AS messages,
       count(*) FILTER (WHERE v2) AS v2_messages,
       count(*) FILTER (WHERE v2 AND flagged) AS frauds,
       CAST(round(CAST(100 * count(*) FILTER (WHERE v2 AND flagged) AS DECIMAL(38, 6))
                  / greatest(count(*) FILTER (WHERE v2), 1), 1) AS DOUBLE) AS fraud_rate_pct
FROM v
"""

# Decoded payload text per message: NULL unless the value is valid UTF-8 holding a JSON object.
_OBJECTS = """
WITH m AS (SELECT "partition", "offset", "timestamp", try(decode("value")) AS t FROM txn_messages),
o AS (SELECT *, CASE WHEN json_valid(t) THEN try(json_type(t)) = 'OBJECT' ELSE false END AS is_object FROM m)
"""

# schema_versions: 'V2' for objects with an is_fraud key, 'V1' for other objects, NULL otherwise.
SCHEMA_VERSION_TAGS = _OBJECTS + """
SELECT "partition", "offset",
       CASE WHEN is_object THEN try(json_extract_string(t, '$.transaction_id')) END AS transaction_id,
       CASE WHEN is_object THEN CASE WHEN list_contains(try(json_keys(t)), 'is_fraud') THEN 'V2' ELSE 'V1' END END
       AS schema_version
FROM o
"""

# replay_dedup: each decoded transaction id at its first arrival (time, partition, offset); NULL ids all kept.
FIRST_ARRIVALS = _OBJECTS + """
, d AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN is_object THEN try(json_extract_string(t, '$.transaction_id')) END AS transaction_id FROM o)
SELECT "partition", "offset", transaction_id FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") AS rn FROM d)
WHERE transaction_id IS NULL OR rn = 1
"""

# alert_feed_decode: typed alert fields from the alert topic's JSON; NULL fields for anything but an object.
ALERT_FEED_FIELDS = """
WITH m AS (SELECT "partition", "offset", try(decode("value")) AS t FROM alert_feed),
o AS (SELECT *, CASE WHEN json_valid(t) THEN try(json_type(t)) = 'OBJECT' ELSE false END AS is_object FROM m),
f AS (SELECT "partition", "offset",
             CASE WHEN is_object THEN try(json_extract_string(t, '$.transaction_id')) END AS transaction_id,
             CASE WHEN is_object THEN try(json_extract_string(t, '$.transaction_time')) END AS time_text,
             CASE WHEN is_object THEN try(json_extract_string(t, '$.customer_id')) END AS customer_id,
             CASE WHEN is_object AND try(json_type(t, '$.amount')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN try(CAST(json_extract(t, '$.amount') AS DOUBLE)) END AS amount,
             CASE WHEN is_object THEN try(json_extract_string(t, '$.merchant_category')) END AS merchant_category,
             CASE WHEN is_object THEN try(json_extract_string(t, '$.country')) END AS country,
             CASE WHEN is_object AND try(json_type(t, '$.is_fraud')) = 'BOOLEAN'
                  THEN try(CAST(json_extract(t, '$.is_fraud') AS BOOLEAN)) END AS is_fraud,
             CASE WHEN is_object THEN try(json_extract_string(t, '$.fraud_reason')) END AS fraud_reason,
             CASE WHEN is_object AND try(json_type(t, '$.risk_score')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN try(CAST(json_extract(t, '$.risk_score') AS DOUBLE)) END AS risk_score
      FROM o)
SELECT "partition", "offset", transaction_id,
       try(strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AT TIME ZONE 'UTC') AS transaction_time,
       customer_id, amount, merchant_category, country, is_fraud, fraud_reason, risk_score
FROM f
"""

# Decoded amount and upstream flag per message, as the permissive decoder reads them: a JSON number, or the
# text NaN / Infinity; anything else is NULL.
_AMOUNT_AND_FLAG = _OBJECTS + """
, d AS (SELECT
    CASE WHEN NOT is_object THEN NULL
         WHEN try(json_type(t, '$.amount')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(CAST(json_extract(t, '$.amount') AS DOUBLE))
         WHEN try(json_extract_string(t, '$.amount')) = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN try(json_extract_string(t, '$.amount')) IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE)
         WHEN try(json_extract_string(t, '$.amount')) IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE)
    END AS amount,
    CASE WHEN is_object AND try(json_type(t, '$.is_fraud')) = 'BOOLEAN' THEN try(CAST(json_extract(t, '$.is_fraud') AS BOOLEAN)) END
    AS is_fraud
  FROM o)
"""

# threshold_backtest: per threshold, messages with amount above it, true verdicts and NULL verdicts.
THRESHOLD_OUTCOMES = _AMOUNT_AND_FLAG + """
SELECT 1000.0 AS threshold, count(*) FILTER (WHERE amount > 1000.0) AS amount_flags,
       count(*) FILTER (WHERE is_fraud OR amount > 1000.0) AS verdict_true,
       count(*) FILTER (WHERE (is_fraud OR amount > 1000.0) IS NULL) AS verdict_null FROM d
UNION ALL
SELECT 2000.0 AS threshold, count(*) FILTER (WHERE amount > 2000.0) AS amount_flags,
       count(*) FILTER (WHERE is_fraud OR amount > 2000.0) AS verdict_true,
       count(*) FILTER (WHERE (is_fraud OR amount > 2000.0) IS NULL) AS verdict_null FROM d
UNION ALL
SELECT 3000.0 AS threshold, count(*) FILTER (WHERE amount > 3000.0) AS amount_flags,
       count(*) FILTER (WHERE is_fraud OR amount > 3000.0) AS verdict_true,
       count(*) FILTER (WHERE (is_fraud OR amount > 3000.0) IS NULL) AS verdict_null FROM d
UNION ALL
SELECT 5000.0 AS threshold, count(*) FILTER (WHERE amount > 5000.0) AS amount_flags,
       count(*) FILTER (WHERE is_fraud OR amount > 5000.0) AS verdict_true,
       count(*) FILTER (WHERE (is_fraud OR amount > 5000.0) IS NULL) AS verdict_null FROM d
UNION ALL
SELECT 10000.0 AS threshold, count(*) FILTER (WHERE amount > 10000.0) AS amount_flags,
       count(*) FILTER (WHERE is_fraud OR amount > 10000.0) AS verdict_true,
       count(*) FILTER (WHERE (is_fraud OR amount > 10000.0) IS NULL) AS verdict_null FROM d
"""

# fraud_verdict: upstream flag OR amount above 5000 (three-valued), with the reason text.
LIVE_VERDICTS = _OBJECTS + """
, d AS (SELECT "partition", "offset",
    CASE WHEN is_object THEN try(json_extract_string(t, '$.transaction_id')) END AS transaction_id,
    CASE WHEN is_object AND try(json_type(t, '$.is_fraud')) = 'BOOLEAN' THEN try(CAST(json_extract(t, '$.is_fraud') AS BOOLEAN)) END
    AS is_fraud,
    CASE WHEN is_object THEN try(json_extract_string(t, '$.fraud_reason')) END AS fraud_reason,
    CASE WHEN NOT is_object THEN NULL
         WHEN try(json_type(t, '$.amount')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(CAST(json_extract(t, '$.amount') AS DOUBLE))
         WHEN try(json_extract_string(t, '$.amount')) = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN try(json_extract_string(t, '$.amount')) IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE)
         WHEN try(json_extract_string(t, '$.amount')) IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE)
    END AS amount
  FROM o),
s AS (SELECT *, amount > 5000.0 AS high FROM d)
SELECT "partition", "offset", transaction_id, is_fraud, fraud_reason, amount,
       is_fraud OR high AS is_fraud_detected,
       CASE WHEN is_fraud OR high
            THEN (CASE WHEN is_fraud THEN 'Producer: ' || fraud_reason || ' | ' ELSE '' END)
                 || (CASE WHEN high THEN 'Spark: High Amount' ELSE '' END)
            ELSE 'none' END AS fraud_detection_reason
FROM s
"""

# version_rollout_daily: V1, V2 and unknown messages per UTC event day (from an integer epoch-ms timestamp).
VERSIONS_PER_EVENT_DAY = _OBJECTS + """
, d AS (SELECT
    CASE WHEN is_object THEN CASE WHEN list_contains(try(json_keys(t)), 'is_fraud') THEN 'V2' ELSE 'V1' END END AS version,
    CASE WHEN is_object AND try(json_type(t, '$.timestamp')) IN ('BIGINT', 'UBIGINT')
         THEN try(CAST(json_extract(t, '$.timestamp') AS BIGINT)) END AS ms
  FROM o)
SELECT CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999
            THEN DATE '1970-01-01' + CAST(floor(ms / 86400000.0) AS INTEGER) END AS event_date,
       count(*) FILTER (WHERE version = 'V1') AS v1_messages,
       count(*) FILTER (WHERE version = 'V2') AS v2_messages,
       count(*) FILTER (WHERE version IS NULL) AS unknown_messages
FROM d GROUP BY 1
"""
