"""DuckDB SQL fragments stating what the ingest rules accept.

They are composed into the ``*_SQL`` reference queries of the plan modules,
which the tests run on DuckDB and compare with the Spark plans.
"""

# Typed fields and refusal reason of every event message.
CLASSIFIED_MESSAGES_SQL = r"""
msg AS (
  SELECT log_offset, log_partition, arrival_ts, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
                   AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM event_messages
), fld AS (
  SELECT *,
         json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.content_id') AS content_id,
         json_extract_string(j, '$.event_type') AS event_type,
         json_type(j, '$.timestamp') AS ts_type,
         json_extract_string(j, '$.timestamp') AS ts_text,
         json_type(j, '$.dwell_time_ms') AS dwell_type,
         json_extract_string(j, '$.dwell_time_ms') AS dwell_text
  FROM msg
), typed AS (
  SELECT *,
         CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN try_cast(regexp_replace(ts_text, '(\.[0-9]{1,3})[0-9]*Z$', '\1Z') AS TIMESTAMPTZ)
         END AS event_time,
         CASE WHEN dwell_type IN ('UBIGINT', 'BIGINT') THEN try_cast(dwell_text AS BIGINT)
              WHEN dwell_type = 'DOUBLE' THEN try_cast(trunc(dwell_text::DOUBLE) AS BIGINT)
              WHEN dwell_type = 'VARCHAR'
                   AND regexp_full_match(dwell_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN try_cast(trunc(dwell_text::DECIMAL(38, 9)) AS BIGINT)
              ELSE 0 END AS dwell_raw
  FROM fld
), classified AS (
  SELECT log_offset, log_partition, arrival_ts, payload, user_id, content_id, event_type,
         coalesce(dwell_raw, 0) AS dwell_time_ms, event_time,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN user_id IS NULL OR content_id IS NULL OR event_type IS NULL THEN 'missing_field'
              WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed
), valid AS (
  SELECT log_offset, log_partition, arrival_ts, payload, user_id, content_id, event_type,
         dwell_time_ms, event_time
  FROM classified WHERE reason IS NULL
)"""


def ratio_text_sql(n: str, d: str) -> str:
    """Two-decimal text of n / d, half away from zero, from integers only."""
    h = f"((200 * (abs({n}) % {d}) + {d}) // (2 * {d}))"
    return (
        f"(CASE WHEN {d} = 0 THEN '0.00' ELSE "
        f"(CASE WHEN {n} < 0 THEN '-' ELSE '' END) || "
        f"((abs({n}) // {d}) + {h} // 100)::VARCHAR || '.' || "
        f"lpad(({h} % 100)::VARCHAR, 2, '0') END)"
    )


def bucket_sql(ts: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    ms = seconds * 1000
    return f"to_timestamp((epoch_ms({ts}) // {ms}) * {seconds})"
