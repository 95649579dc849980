SELECT
    receipt_item_id,
    CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
         THEN CAST(trim(price, ' ') AS DECIMAL(18, 4)) END AS price,
    CASE WHEN regexp_full_match(trim(quantity, ' '), '-?[0-9]{1,14}([.][0-9]{1,4})?')
         THEN CAST(trim(quantity, ' ') AS DECIMAL(18, 4)) END AS quantity
FROM receiptitems
