"""DuckDB queries for the ingest job and its reports."""

from lakeprep.plans.parts_sql import ALL_COLUMNS, RAW_COLUMNS


def _split_fields_sql(line: str) -> str:
    """Build SQL that replaces unquoted delimiters with line feeds, then splits fields on them."""
    newline_delimited = f"""array_to_string(list_transform(
        string_split({line}, '"'),
        lambda part, i: if(i % 2 = 1, replace(part, delimiter, chr(10)), part)
    ), '"')"""
    return f"""list_transform(
        string_split({newline_delimited}, chr(10)),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    )"""


FILES = f"""
SELECT *, list_transform({_split_fields_sql("lines[1]")}, lambda name: lower(trim(name, ' '))) AS names
FROM (
    SELECT file_path, modified_at, strlen(content) AS size_bytes,
           lower(split_part(string_split(file_path, '/')[-1], '.', 1)) AS table_name,
           file_path ILIKE '%.csv' AS is_csv,
           if(starts_with(content, chr(65279)), content[2:], content) AS body,
           string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           CASE WHEN NOT is_csv THEN NULL WHEN contains(lines[1], ',') THEN ','
                WHEN contains(lines[1], ';') THEN ';' WHEN contains(lines[1], '|') THEN '|'
           END AS delimiter
    FROM landing_files
)
"""

ACCEPTED_FILES = f"SELECT * FROM ({FILES}) WHERE delimiter IS NOT NULL"

RECORDS = f"""
SELECT *, {_split_fields_sql("line")} AS fields
FROM (
    SELECT file_path, modified_at, table_name, delimiter, names, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM ({ACCEPTED_FILES})
) WHERE line_no > 1 AND line <> ''
"""


def deliveries(table: str) -> str:
    """Build a query for a table's delivered records in its raw schema."""
    select_list = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in RAW_COLUMNS[table]
    )
    return f"""
    SELECT modified_at, file_path, line_no, {select_list} FROM ({RECORDS}) WHERE table_name = '{table}'
    """


INGEST_CSV_TO_PARQUET = f"""
SELECT table_name, column_name, count(line) AS row_count,
       count(nullif(fields[list_position(names, column_name)], '')) AS filled_count,
       coalesce(sum(length(fields[list_position(names, column_name)])), 0)::BIGINT AS char_count
FROM (SELECT DISTINCT table_name, unnest(names) AS column_name FROM ({ACCEPTED_FILES}))
LEFT JOIN ({RECORDS}) USING (table_name)
GROUP BY table_name, column_name
"""

DISCOVER_LANDING_FILES = f"""
SELECT file_path, table_name, size_bytes,
       CASE WHEN NOT is_csv THEN 'ignored' WHEN body = '' THEN 'empty'
            WHEN delimiter IS NULL THEN 'no_delimiter'
            WHEN records = 0 THEN 'header_only' ELSE 'ok' END AS status,
       delimiter, if(delimiter IS NULL, NULL, len(names))::INT AS column_count,
       if(delimiter IS NULL, NULL, records) AS record_count
FROM (SELECT *, len(list_filter(lines[2:], lambda line: line <> '')) AS records FROM ({FILES}))
"""

INGEST_CLIENTE_RECORDS = (
    f"SELECT * EXCLUDE (modified_at) FROM ({deliveries('cliente')})"
)

LANDING_HEADER_DRIFT = f"""
SELECT file_path, table_name,
       coalesce(array_to_string(
           list_sort(list_filter(expected, lambda name: name NOT IN names)), ','
       ), '') AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct(list_filter(names, lambda name: name NOT IN expected))), ','
       ), '') AS extra_columns,
       list_filter(names, lambda name, i: name IN expected AND list_position(names, name) = i)
           <> list_filter(expected, lambda name: name IN names) AS reordered
FROM ({ACCEPTED_FILES})
JOIN (
    SELECT table_name, list(column_name ORDER BY position) AS expected
    FROM ({ALL_COLUMNS}) GROUP BY table_name
) USING (table_name)
WHERE names <> expected
"""

QUARANTINE_MALFORMED_RECORDS = f"""
SELECT file_path, line_no, table_name, len(names)::INT AS expected_fields,
       len(fields)::INT AS found_fields, line
FROM ({RECORDS}) WHERE len(fields) <> len(names)
"""

RESENT_LANDING_FILES = f"""
SELECT file_path, table_name, modified_at, first(file_path) OVER copies AS original_path,
       first(modified_at) OVER copies AS original_modified_at
FROM ({ACCEPTED_FILES}) JOIN landing_files USING (file_path, modified_at)
WINDOW copies AS (PARTITION BY table_name, content ORDER BY modified_at, file_path)
QUALIFY row_number() OVER copies > 1
"""
