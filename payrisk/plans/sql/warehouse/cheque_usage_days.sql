SELECT store_id AS bid,
       count(DISTINCT attempt_date) FILTER (cheque IS NOT NULL) AS cheque_usage,
       cheque_usage > 5 AS cheque_customer
FROM store_visits
WHERE store_id IS NOT NULL
GROUP BY store_id
