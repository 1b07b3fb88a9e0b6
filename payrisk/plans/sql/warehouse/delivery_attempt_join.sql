SELECT order_item_id, buyer_id, quantity, orderitem_id IS NOT NULL AS attempted,
       attempt_date, reattempt_quantity, return_quantity, isfillrate
FROM order_items
LEFT JOIN item_attempts ON orderitem_id = order_item_id
