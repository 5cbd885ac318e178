"""The fusion results stated in SQL (DuckDB dialect), as an independent check.

Each query reads a view ``signal_records`` with the broker record columns. The
pairing rule is written in its window form over whole sequences (no buckets),
the gate as a running last command, and the parsers as the same grammars,
with float suffixes and hexadecimal significands converted explicitly.
"""

from __future__ import annotations

_VALUE_RE = (r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
             r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)")
_HEX_RE = r"^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)$"
_ORDER = "ts, topic, part, off"


def _value(t: str) -> str:
    body = f"regexp_replace({t}, '[fFdD]$', '')"
    hexparts = f"regexp_extract({body}, '{_HEX_RE}', ['s', 'i', 'f', 'e'])"
    hexval = (f"((CASE WHEN {hexparts}.s = '-' THEN -1.0 ELSE 1.0 END)"
              f" * try_cast('0x' || {hexparts}.i || {hexparts}.f AS UBIGINT)::DOUBLE"
              f" * pow(2.0, try_cast({hexparts}.e AS INTEGER) - 4 * length({hexparts}.f)))")
    return (f"CASE WHEN {t} IS NULL OR NOT regexp_full_match({t}, '{_VALUE_RE}') THEN NULL "
            f"WHEN regexp_matches({t}, '[xX]') THEN {hexval} "
            f"ELSE try_cast({body} AS DOUBLE) END")


def _status(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def _trim(t: str) -> str:
    return f"regexp_replace({t}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _chain(mode: str) -> str:
    """The CTE chain: records, pairs, quads, gate, parsed and ruled quads."""
    keyed_pairs = mode != "global"
    p1 = "PARTITION BY key, grp" if keyed_pairs else "PARTITION BY grp"
    p2 = "PARTITION BY key" if keyed_pairs else ""
    pg = "PARTITION BY key" if mode == "keyed" else ""
    return f"""
WITH rec AS (SELECT DISTINCT * FROM signal_records),
log AS (
  SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
         "timestamp" AS ts, topic, "partition" AS part, "offset" AS off,
         coalesce(try(decode(value)), chr(65533)) AS payload
  FROM rec WHERE value IS NOT NULL),
sig AS (
  SELECT *, CASE WHEN topic IN ('statusA', 'statusB') THEN 'AB' ELSE 'CD' END AS grp,
         CASE WHEN topic IN ('statusA', 'valueC') THEN 0 ELSE 1 END AS side
  FROM log WHERE topic IN ('statusA', 'statusB', 'valueC', 'valueD')),
w1 AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS prev_side,
         lag(payload) OVER w AS prev_payload
  FROM sig WINDOW w AS ({p1} ORDER BY {_ORDER})),
r1 AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN rn END)
            OVER ({p1} ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS run_start
  FROM w1),
pairs AS (
  SELECT key, ts, topic, part, off, CASE WHEN grp = 'AB' THEN 0 ELSE 1 END AS qside,
         CASE WHEN side = 0 THEN payload ELSE prev_payload END AS x,
         CASE WHEN side = 1 THEN payload ELSE prev_payload END AS y
  FROM r1 WHERE (rn - run_start) % 2 = 1),
w2 AS (
  SELECT *, row_number() OVER w AS rn, lag(qside) OVER w AS prev_side,
         lag(x) OVER w AS px, lag(y) OVER w AS py
  FROM pairs WINDOW w AS ({p2} ORDER BY {_ORDER})),
r2 AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = qside THEN rn END)
            OVER ({p2} ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS run_start
  FROM w2),
quads AS (
  SELECT key, ts, topic, part, off,
         CASE WHEN qside = 0 THEN x ELSE px END AS sa,
         CASE WHEN qside = 0 THEN y ELSE py END AS sb,
         CASE WHEN qside = 1 THEN x ELSE px END AS vc,
         CASE WHEN qside = 1 THEN y ELSE py END AS vd
  FROM r2 WHERE (rn - run_start) % 2 = 1),
cmds AS (
  SELECT key, ts, topic, part, off, payload = 'start' AS cmd
  FROM log WHERE topic = 'eventE' AND payload IN ('start', 'close')),
events AS (
  SELECT key, ts, topic, part, off, sa, sb, vc, vd, NULL::BOOLEAN AS cmd, true AS is_quad
  FROM quads
  UNION ALL
  SELECT key, ts, topic, part, off, NULL, NULL, NULL, NULL, cmd, false FROM cmds),
gates AS (
  SELECT * FROM (
    SELECT *, coalesce(last_value(cmd IGNORE NULLS)
              OVER ({pg} ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              false) AS gate
    FROM events)
  WHERE is_quad),
gated AS (SELECT * FROM gates WHERE gate),
trimmed AS (
  SELECT *, {_trim('vc')} AS tc, {_trim('vd')} AS td FROM gated),
parsed AS (
  SELECT key, ts, topic, part, off, {_status('sa')} AS a, {_status('sb')} AS b,
         {_value('tc')} AS c, {_value('td')} AS d
  FROM trimmed),
ruled AS (
  SELECT *, CASE WHEN a = 1 AND b = 1 THEN 'sum'
                 WHEN a = 0 AND b = 0 AND d <> 0 THEN 'ratio'
                 WHEN a = 0 AND b = 0 THEN 'fallback' ELSE 'none' END AS branch,
            CASE WHEN a = 1 AND b = 1 THEN c + d
                 WHEN a = 0 AND b = 0 THEN CASE WHEN d <> 0 THEN c / d ELSE c END
                 ELSE 0.0 END AS result
  FROM parsed
  WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL),
results AS (SELECT * FROM ruled WHERE result <> 0)"""


def results_sql(mode: str) -> str:
    """Nonzero results of the fusion job in ``mode`` (keyed, broadcast or global)."""
    key_out = "key, " if mode != "global" else ""
    return _chain(mode) + f"""
SELECT {key_out}ts, topic, part AS "partition", off AS "offset", a AS "statusA",
       b AS "statusB", c AS "valueC", d AS "valueD", result
FROM results
"""


_FINITE = "CASE WHEN isfinite(result) THEN result END"

QUAD_LOSSES_SQL = _chain("keyed") + """
SELECT key, count(*) AS quads, count(*) FILTER (WHERE gate) AS passed,
       count(*) FILTER (WHERE NOT gate) AS dropped
FROM gates GROUP BY key
"""

BRANCH_SUMMARY_SQL = _chain("keyed") + """,
typed AS (
  SELECT p.key, p.a IS NOT NULL AND p.b IS NOT NULL AND p.c IS NOT NULL AND p.d IS NOT NULL
         AS ok, r.branch, r.result
  FROM parsed p LEFT JOIN ruled r
    ON r.topic = p.topic AND r.part = p.part AND r.off = p.off)
SELECT key, count(*) AS gated, count(*) FILTER (WHERE NOT ok) AS bad_text,
       count(*) FILTER (WHERE branch = 'sum') AS sum_branch,
       count(*) FILTER (WHERE branch = 'ratio') AS ratio_branch,
       count(*) FILTER (WHERE branch = 'fallback') AS fallback_branch,
       count(*) FILTER (WHERE branch = 'none') AS none_branch,
       count(*) FILTER (WHERE branch <> 'none' AND result = 0) AS zero_results,
       count(*) FILTER (WHERE ok AND result <> 0) AS results
FROM typed GROUP BY key
"""

HOURLY_STATS_SQL = _chain("keyed") + f"""
SELECT key, date_trunc('hour', ts) AS hour, count(*) AS results,
       count({_FINITE}) AS finite, min({_FINITE}) AS min_result, max({_FINITE}) AS max_result,
       avg({_FINITE}) AS mean_result
FROM results GROUP BY 1, 2
"""

STATUS_AGREEMENT_SQL = _chain("keyed") + f""",
sp AS (SELECT key, ts, {_status('x')} AS a, {_status('y')} AS b FROM pairs WHERE qside = 0)
SELECT key, date_trunc('hour', ts) AS hour, count(*) AS pairs,
       count(*) FILTER (WHERE (a = 1 AND b = 1) OR (a = 0 AND b = 0)) AS matching,
       count(*) FILTER (WHERE (a = 1 AND b = 1) OR (a = 0 AND b = 0)) / count(*) AS match_share
FROM sp GROUP BY 1, 2
"""

KEYED_RESULTS_SQL = results_sql("keyed")
BROADCAST_RESULTS_SQL = results_sql("broadcast")
GLOBAL_RESULTS_SQL = results_sql("global")
