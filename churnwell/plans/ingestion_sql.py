"""SQL equivalents of the raw-zone queries. The CSV queries are omitted because SQL cannot decode their files."""

SNAPSHOT_FILE_PATTERN = r"'([^/]+)/loaded_at=([^/]+)/[^/]*\.jsonl'"
NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
DATE_PATTERN = r"'\d{4}-\d\d-\d\d'"
TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'"

PARSED_LINES = rf"""(
    SELECT *, regexp_matches(line_text, '\S') AS is_record,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{{') THEN line_text END AS document
    FROM staged_lines WHERE ends_with(source_file, '.jsonl'))"""

SNAPSHOT_LINES = f"""(
    SELECT *, regexp_extract(source_file, {SNAPSHOT_FILE_PATTERN}, 1) AS source_name,
           regexp_extract(source_file, {SNAPSHOT_FILE_PATTERN}, 2) AS loaded_at_utc
    FROM {PARSED_LINES} WHERE regexp_full_match(source_file, {SNAPSHOT_FILE_PATTERN}))"""

IS_RECORD_IN_VALID_FILE = f"""is_record
    AND source_file NOT IN (SELECT source_file FROM {PARSED_LINES} WHERE is_record AND document IS NULL)"""


def json_string_sql(document: str, key: str) -> str:
    """Build SQL that extracts a top-level JSON field, returning NULL unless it is a string."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document} ->> '$.{key}' END"


def safe_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type``, returning NULL if the full regex match or the cast fails."""
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {data_type}) END"


JSONL_SCAN = f"""
SELECT strptime(loaded_at_utc, '%Y%m%dT%H%M%SZ') AS loaded_at,
       {json_string_sql("document", "event_id")} AS event_id,
       {json_string_sql("document", "customer_id")} AS customer_id,
       {safe_cast_sql(json_string_sql("document", "event_timestamp"), TIMESTAMP_PATTERN, "TIMESTAMP")} AS event_timestamp,
       {json_string_sql("document", "event_type")} AS event_type,
       {safe_cast_sql("document ->> '$.event_value'", NUMBER_PATTERN, "DOUBLE")} AS event_value,
       CASE WHEN json_type(document, '$.context.tags') = 'ARRAY' THEN document ->> '$.context.tags[*]' END
           AS context_tags
FROM {SNAPSHOT_LINES} WHERE source_name = 'product_events' AND {IS_RECORD_IN_VALID_FILE}
"""

RAW_AUDIT_LOAD = f"""
SELECT source_file, {json_string_sql("document", "customer_id")} AS customer_id,
       len(list_distinct(json_keys(document)))::INT AS field_count, document AS raw_json
FROM {PARSED_LINES} WHERE {IS_RECORD_IN_VALID_FILE}
"""

STAGED_FILE_CHECKSUMS = f"""
SELECT source_file, records, strlen(content) AS record_bytes, sha256(content) AS checksum
FROM (SELECT source_file, count(*) FILTER (is_record) AS records,
             coalesce(string_agg(line_text, '' ORDER BY line_no) FILTER (is_record), '') AS content
      FROM {PARSED_LINES} GROUP BY source_file)
"""

MALFORMED_STAGED_FILES = f"""
SELECT source_file, count(document) AS records, count(*) - count(document) AS malformed_lines
FROM {PARSED_LINES} WHERE is_record GROUP BY source_file HAVING malformed_lines > 0
"""

MANIFEST_DIFF_WITHOUT_CHECKSUM = f"""
SELECT source_name, loaded_at_utc, file_count, records, lag(records) OVER loads AS previous_records,
       records - previous_records AS record_change, content <> lag(content) OVER loads AS content_changed
FROM (SELECT source_name, loaded_at_utc, count(DISTINCT source_file) AS file_count,
             count(*) FILTER (is_record) AS records,
             coalesce(list(line_text ORDER BY line_text) FILTER (is_record), []) AS content
      FROM {SNAPSHOT_LINES} GROUP BY source_name, loaded_at_utc)
WINDOW loads AS (PARTITION BY source_name ORDER BY loaded_at_utc)
"""
