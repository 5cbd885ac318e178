"""Stored-results checks stated in SQL (DuckDB dialect), over a view ``stored_results``."""

from __future__ import annotations

_TUPLE = '"valueC", "valueD", "statusA", "statusB", result'

STORED_DUPLICATES_SQL = f"""
SELECT {_TUPLE}, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM stored_results GROUP BY {_TUPLE} HAVING count(*) > 1
"""

STORED_FIRST_INSERTS_SQL = f"""
SELECT id, "valueC", "valueD", "statusA", "statusB", result, processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_TUPLE} ORDER BY id) AS rn FROM stored_results)
WHERE rn = 1
"""

STORED_RULE_CHECK_SQL = """
SELECT id, "valueC", "valueD", "statusA", "statusB", result, expected FROM (
  SELECT *, CASE WHEN "statusA" = 1 AND "statusB" = 1 THEN "valueC" + "valueD"
                 WHEN "statusA" = 0 AND "statusB" = 0 THEN
                   CASE WHEN "valueD" <> 0 THEN "valueC" / "valueD" ELSE "valueC" END
                 ELSE 0.0 END AS expected
  FROM stored_results)
WHERE result IS DISTINCT FROM expected
"""
