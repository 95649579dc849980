WITH masked AS (
    -- With each well-formed string cut down to a pair of quotes, the grammar is short.
    SELECT file_id, line_no, line_text,
        regexp_replace(line_text, '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', '""', 'g')
            AS outline
    FROM drop_lines JOIN drop_files USING (file_id)
    WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/') AND line_text != ''
), parsed AS (
    SELECT file_id, line_no,
        if(regexp_full_match(outline,
               replace(' \{ ("" : (""|null) (, "" : (""|null) )*)?\} ', ' ', '[ \t\r\n]*')),
           line_text, NULL) AS claim
    FROM masked
), picked AS (
    SELECT file_id, line_no, claim,
        list_transform(['claim_id', 'customer_id', 'offer_code', 'amount', 'remark'],
            lambda name: list_reverse(json_extract_string(claim, '$.*'))
                [list_position(list_reverse(json_keys(claim)), name)]) AS cells
    FROM parsed
), judged AS (
    SELECT *,
        CASE WHEN claim IS NULL THEN 'malformed'
             WHEN list_max(list_transform(cells, lambda c: length(c))) > 255 THEN 'too_long'
             ELSE 'loaded' END AS status
    FROM picked
)
SELECT
    file_id, line_no, status, kept[1] AS claim_id, kept[2] AS customer_id, kept[3] AS offer_code,
    kept[4] AS amount, kept[5] AS remark
FROM (SELECT *, if(status = 'loaded', cells, NULL) AS kept FROM judged)
