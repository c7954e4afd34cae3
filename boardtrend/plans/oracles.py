"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is named for what it computes and reads the stored tables as
views named after them.  Tests run the SQL and compare it with the job.
``STRIP`` removes the same Unicode whitespace as ``functions.text.strip``.
"""

from __future__ import annotations

SPACE_CLASS = r"[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


# Numeric quota, applicants and ratio of every saved record.
RATIO_VALUE_PARSE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM observation_history),
c AS (
  SELECT capture_id, row_order,
         replace({_strip('quota')}, ',', '') AS q,
         replace({_strip('applicants')}, ',', '') AS a,
         regexp_replace({_strip('ratio')}, '{SPACE_CLASS}', ' ', 'g') AS r
  FROM h)
SELECT capture_id, row_order,
       CASE WHEN regexp_full_match(q, '[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS quota_value,
       CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS applicants_value,
       CASE WHEN regexp_full_match(r, '[0-9]+(\\.[0-9]+)? *: *1')
            THEN TRY_CAST(regexp_extract(r, '^([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END AS ratio_value
FROM c
"""

# Records, repeated label sets, empty ratios and total rows of each saved capture.
HISTORY_CAPTURE_SUMMARY_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM observation_history),
s AS (
  SELECT capture_id, source_id, captured_at, row_order, {_strip('ratio')} AS r, {_strip('unit')} AS u,
         row_number() OVER (PARTITION BY capture_id, {_strip('track')}, {_strip('division')},
                            {_strip('college')}, {_strip('unit')}, {_strip('quota')} ORDER BY row_order) AS n
  FROM h)
SELECT capture_id, source_id, captured_at, count(*) AS records,
       count(*) FILTER (WHERE n > 1) AS repeated,
       count(*) FILTER (WHERE r IS NULL OR r = '' OR r = '-') AS empty_ratio,
       count(*) FILTER (WHERE u = '합계') AS total_rows,
       min(row_order) AS first_row_order, max(row_order) AS last_row_order
FROM s GROUP BY capture_id, source_id, captured_at
"""

# Daily fetch health per source.
CAPTURE_STATUS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
f AS (
  SELECT source_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
         (http_status <> 200 OR html IS NULL OR html = '') AS failed,
         lower(html) LIKE '%<table%' AS has_table, lower(html) LIKE '%</html>%' AS has_end
  FROM c)
SELECT source_id, day, count(*) AS captures,
       count(*) FILTER (WHERE NOT failed AND has_table AND has_end) AS ok,
       count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE NOT failed AND NOT has_table) AS no_table,
       count(*) FILTER (WHERE NOT failed AND has_table AND NOT has_end) AS truncated
FROM f GROUP BY source_id, day
"""

# Body rows by cell count for each source.
ROW_WIDTH_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (capture_id, row_idx) * FROM row_cells WHERE section = 'tbody'),
g AS (SELECT source_id, len(cells) AS width, count(*) AS rows, count(DISTINCT capture_id) AS captures
      FROM r GROUP BY 1, 2)
SELECT g.source_id, p.layout, CAST(width AS INTEGER) AS width, rows, captures,
       rows / sum(rows) OVER (PARTITION BY g.source_id) AS share
FROM g LEFT JOIN source_profiles p USING (source_id)
"""

ORACLES = {
    "ratio_value_parse": RATIO_VALUE_PARSE_SQL,
    "history_capture_summary": HISTORY_CAPTURE_SUMMARY_SQL,
    "capture_status_summary": CAPTURE_STATUS_SUMMARY_SQL,
    "row_width_profile": ROW_WIDTH_PROFILE_SQL,
}
