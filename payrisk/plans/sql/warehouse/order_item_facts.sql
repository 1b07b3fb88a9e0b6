-- uses: order_item_enrich
SELECT line.*, orderitem_id IS NOT NULL AS attempted,
       attempt_date, reattempt_quantity, return_quantity, isfillrate
FROM order_item_enrich line
LEFT JOIN item_attempts ON orderitem_id = order_item_id
