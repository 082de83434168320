"""Jobs over the landed JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import landing
from .tables import TableSource, Tables

LANDED_FILE_AUDIT_SQL = """
WITH l AS (
  SELECT *, regexp_matches(line, '^\\s*$') AS blank,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM landed_lines)
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND NOT obj) AS malformed_lines,
       count(*) FILTER (WHERE NOT blank AND obj) AS records,
       arg_max(NOT blank AND NOT obj, line_no) AS truncated_tail
FROM l GROUP BY source_file
"""


_OBJECT = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"

EVENT_TS_FORM_REPORT_SQL = f"""
WITH l AS (
  SELECT line, regexp_matches(line, '^\\s*$') AS blank, {_OBJECT} AS obj FROM landed_lines),
t AS (
  SELECT *, CASE WHEN obj THEN json_type(line, '$.event_ts') END AS jt,
            CASE WHEN obj THEN json_extract_string(line, '$.event_ts') END AS txt FROM l),
f AS (
  SELECT CASE
    WHEN blank OR NOT obj THEN 'not_json'
    WHEN jt IS NULL OR jt = 'NULL' THEN 'null'
    WHEN jt <> 'VARCHAR' THEN 'not_text'
    WHEN regexp_full_match(txt, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?[+-]\\d{{2}}:\\d{{2}}')
         AND try_cast(txt AS TIMESTAMPTZ) IS NOT NULL THEN 'iso_offset'
    WHEN regexp_full_match(txt, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z')
         AND try_cast(txt AS TIMESTAMPTZ) IS NOT NULL THEN 'iso_z'
    WHEN regexp_full_match(txt, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
         AND try_cast(txt AS TIMESTAMP) IS NOT NULL THEN 'space_no_offset'
    ELSE 'unparseable' END AS form FROM t)
SELECT form, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY form
"""

UNKNOWN_FIELD_REPORT_SQL = f"""
WITH o AS (SELECT source_file, line_no, arrived_at, line FROM landed_lines WHERE {_OBJECT.replace('line', 'landed_lines.line')}),
k AS (SELECT source_file, line_no, arrived_at, line, unnest(json_keys(line)) AS field FROM o)
SELECT field, count(DISTINCT (source_file, line_no)) AS lines, count(DISTINCT source_file) AS files,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       list_sort(list_distinct(list(CASE json_type(line, '$."' || field || '"')
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END))) AS json_types
FROM k
WHERE field NOT IN ('event_id', 'event_ts', 'store_id', 'sku', 'qty', 'price', 'channel')
GROUP BY field
"""


def raw_parse_keep_corrupt(spark: SparkSession, root: TableSource) -> DataFrame:
    return landing.raw_parse_keep_corrupt(Tables(spark, root).landed())


def unknown_field_report(spark: SparkSession, root: TableSource) -> DataFrame:
    return landing.unknown_field_report(Tables(spark, root).landed())


def event_ts_form_report(spark: SparkSession, root: TableSource) -> DataFrame:
    return landing.event_ts_form_report(Tables(spark, root).landed())


def landed_file_audit(spark: SparkSession, root: TableSource) -> DataFrame:
    return landing.landed_file_audit(Tables(spark, root).landed())
