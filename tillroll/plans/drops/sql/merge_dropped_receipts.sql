-- uses: keyed_cells
WITH delivered AS (
    SELECT file_id, line_no, modified_at, map(list(json_key), list(nullif(cell, ''))) AS record
    FROM keyed_cells
    WHERE table_name = 'iidwreceipts'
    GROUP BY ALL
), updates AS (
    SELECT
        try_cast(record['id'] AS BIGINT) AS id,
        if(regexp_full_match(record['customer_id'], '[0-9]{1,18}'),
           try_cast(record['customer_id'] AS BIGINT), NULL) AS customer_id,
        record['retailer_id'] AS retailer_id,
        record['total_price'] AS total_price,
        record['created_at'] AS created_at,
        file_id
    FROM delivered
    WHERE regexp_full_match(record['id'], '[0-9]{1,18}')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1
), merged AS (
    SELECT *, if(id IN (SELECT id FROM receipts), 'updated', 'inserted') AS outcome FROM updates
    UNION
    SELECT *, NULL, 'kept' FROM receipts ANTI JOIN updates USING (id)
)
SELECT
    id AS receipt_id,
    customer_id,
    retailer_id,
    CASE WHEN regexp_full_match(trim(total_price, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
         THEN CAST(trim(total_price, ' ') AS DECIMAL(18, 4)) END AS total_price,
    CASE WHEN regexp_full_match(created_at,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?')
          AND created_at NOT LIKE '0000%'
         THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
    outcome,
    file_id
FROM merged
