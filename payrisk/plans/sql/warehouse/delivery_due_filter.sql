SELECT order_item_id, buyer_id, count(*) AS copies, due.promises
FROM order_items
JOIN (SELECT promised_entity_id, count(*) AS promises
      FROM promises
      WHERE updated_promise_time::DATE = DATE '2017-11-28'
      GROUP BY ALL) due ON promised_entity_id = order_item_id
WHERE buyer_id IN (SELECT customerid FROM buyers WHERE NOT istestcustomer AND customerid <> 'C8')
GROUP BY ALL
