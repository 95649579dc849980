-- uses: csv_files
SELECT
    file_id,
    line_no,
    line_text,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    CASE WHEN array_to_string(tokens, '') = line_text || ','
         THEN list_transform(tokens, lambda t: if(t[1] = '"', replace(t[2:-3], '""', '"'), t[:-2]))
    END AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),') AS tokens
    FROM drop_lines SEMI JOIN csv_files USING (file_id)
    WHERE line_text != ''
)
