SELECT
    id,
    customer_id,
    retailer_id,
    CASE WHEN regexp_full_match(trim(total_price, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
         THEN CAST(trim(total_price, ' ') AS DECIMAL(18, 4)) END AS total_price,
    CASE WHEN regexp_full_match(created_at,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?')
          AND created_at NOT LIKE '0000%'
         THEN try_cast(created_at AS TIMESTAMP) END AS created_at
FROM receipts
