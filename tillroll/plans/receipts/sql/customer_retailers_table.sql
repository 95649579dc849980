SELECT
    customer_id,
    if(customer_id IS NULL, [], list(retailer_id ORDER BY retailer_id NULLS LAST)) AS retail_ids
FROM (SELECT DISTINCT customer_id, retailer_id FROM receipts)
GROUP BY customer_id
