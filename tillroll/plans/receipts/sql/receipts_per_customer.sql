SELECT customer_id, count(*) AS count_of_receipts
FROM (SELECT DISTINCT id, customer_id FROM receipts)
GROUP BY ALL
