"""Record checks stated in SQL (DuckDB dialect), as independent checks.

Each query reads views named after the tables (``signal_records``,
``offset_commits``).
"""

from __future__ import annotations

from sigfuse.plans.fusion_sql import _VALUE_RE

_KEY = "CASE WHEN key IS NULL THEN NULL ELSE decode(key) END"
_TRIM_CTRL = "regexp_replace({t}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM signal_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT topic, "partition", "offset" AS from_offset, nxt AS to_offset,
       nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

TOPIC_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM signal_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT key) AS keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM d GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM signal_records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
      FROM d)
SELECT topic, "partition", "offset", {_KEY} AS key, "timestamp" AS ts, max_earlier_ts,
       (epoch_us(max_earlier_ts) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM m WHERE "timestamp" < max_earlier_ts
"""

RESTART_BACKLOG_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM signal_records),
c AS (SELECT topic, "partition", max(batch_id) AS committed_batch,
             arg_max(next_offset, batch_id) AS resume
      FROM offset_commits GROUP BY topic, "partition"),
f AS (SELECT topic, "partition", min("offset") AS first FROM d GROUP BY topic, "partition"),
s AS (SELECT coalesce(f.topic, c.topic) AS topic, coalesce(f."partition", c."partition") AS "partition",
             c.committed_batch, coalesce(c.resume, f.first) AS resume_offset
      FROM f FULL OUTER JOIN c ON f.topic = c.topic AND f."partition" = c."partition"),
b AS (SELECT s.topic, s."partition", count(*) AS backlog
      FROM s JOIN d ON d.topic = s.topic AND d."partition" = s."partition"
                   AND d."offset" >= s.resume_offset
      GROUP BY s.topic, s."partition")
SELECT s.topic, s."partition", s.committed_batch, s.resume_offset, coalesce(b.backlog, 0) AS backlog
FROM s LEFT JOIN b ON b.topic = s.topic AND b."partition" = s."partition"
"""

KEY_SKEW_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM signal_records),
k AS (SELECT {_KEY} AS key, count(*) AS records FROM d GROUP BY 1)
SELECT key, records, records / sum(records) OVER () AS share,
       row_number() OVER (ORDER BY records DESC, key ASC NULLS LAST) AS rank
FROM k
"""

_TEXT = "CASE WHEN value IS NULL THEN NULL ELSE coalesce(try(decode(value)), chr(65533)) END"

COMMAND_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM signal_records WHERE topic = 'eventE'),
c AS (SELECT {_KEY} AS key, "timestamp" AS ts, {_TEXT} AS p FROM d),
k AS (SELECT *, CASE WHEN p = 'start' THEN 'start' WHEN p = 'close' THEN 'close'
      WHEN translate(regexp_replace(p, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           IN ('start', 'close') THEN 'near'
      WHEN regexp_full_match({_TRIM_CTRL.format(t='p')}, '{_VALUE_RE}') THEN 'echo'
      ELSE 'other' END AS kind FROM c)
SELECT key, count(*) FILTER (WHERE kind = 'start') AS starts,
       count(*) FILTER (WHERE kind = 'close') AS closes,
       count(*) FILTER (WHERE kind = 'near') AS near_misses,
       count(*) FILTER (WHERE kind = 'echo') AS echoes,
       count(*) FILTER (WHERE kind = 'other') AS others,
       min(ts) FILTER (WHERE kind IN ('start', 'close')) AS first_command_ts
FROM k GROUP BY key
"""

RECORD_VALIDATION_SQL = f"""
WITH t AS (SELECT unnest(['statusA', 'statusB', 'valueC', 'valueD', 'eventE']) AS topic),
r AS (SELECT topic, count(*) AS n_rows FROM signal_records GROUP BY topic),
d AS (SELECT DISTINCT * FROM signal_records),
x AS (SELECT topic, key, value,
             CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS p FROM d),
a AS (SELECT topic, count(*) AS records,
             count(*) FILTER (WHERE key IS NULL) AS null_keys,
             count(*) FILTER (WHERE value IS NULL) AS null_values,
             count(*) FILTER (WHERE value IS NOT NULL AND p IS NULL) AS invalid_utf8,
             count(*) FILTER (WHERE CASE
               WHEN topic = 'eventE' THEN value IS NOT NULL AND coalesce(p, '') NOT IN ('start', 'close')
               WHEN topic IN ('statusA', 'statusB') THEN value IS NULL OR NOT coalesce(
                 regexp_full_match(p, '[+-]?[0-9]+') AND try_cast(p AS INTEGER) IS NOT NULL, false)
               ELSE value IS NULL OR NOT coalesce(
                 regexp_full_match({_TRIM_CTRL.format(t='p')}, '{_VALUE_RE}'), false) END)
               AS unusable
      FROM x GROUP BY topic)
SELECT t.topic, coalesce(n_rows, 0) AS "rows", coalesce(records, 0) AS records,
       coalesce(n_rows, 0) - coalesce(records, 0) AS repeated_rows,
       coalesce(null_keys, 0) AS null_keys, coalesce(null_values, 0) AS null_values,
       coalesce(invalid_utf8, 0) AS invalid_utf8, coalesce(unusable, 0) AS unusable
FROM t LEFT JOIN r USING (topic) LEFT JOIN a USING (topic)
"""

TOPIC_RATE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM signal_records
           WHERE topic IN ('statusA', 'statusB', 'valueC', 'valueD')),
c AS (SELECT {_KEY} AS key, topic, date_trunc('minute', "timestamp") AS minute,
             count(*) AS records
      FROM d GROUP BY 1, 2, 3)
SELECT key, topic, minute, records,
       records / (60.0::DOUBLE * 1000.0::DOUBLE / CASE topic WHEN 'statusA' THEN 100
            WHEN 'statusB' THEN 143 WHEN 'valueC' THEN 67 ELSE 50 END) AS rate_ratio
FROM c
"""
