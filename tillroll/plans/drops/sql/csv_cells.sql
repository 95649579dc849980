-- uses: csv_records
SELECT
    * EXCLUDE (header, lowered, line_text, fields, position),
    position - 1 AS column_index,
    lowered[position] AS json_key,
    fields[position] AS cell
FROM (SELECT *, unnest(generate_series(1, len(header))) AS position FROM csv_records WHERE NOT is_bad)
