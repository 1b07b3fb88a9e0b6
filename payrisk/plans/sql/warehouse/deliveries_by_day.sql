SELECT updated_promise_time::DATE AS delivery_day, businessid AS bid, phonenumber,
       sum((quantity::BIGINT - cancelled_units) * order_item_amount::DOUBLE / nullif(quantity, 0)) AS order_value
FROM promises
JOIN order_items ON order_item_id = promised_entity_id
JOIN buyers ON customerid = buyer_id
WHERE NOT istestcustomer AND customerid <> 'C8'
GROUP BY ALL
