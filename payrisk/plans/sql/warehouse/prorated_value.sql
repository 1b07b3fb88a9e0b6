SELECT order_item_id,
       (quantity::BIGINT - cancelled_units) * order_item_amount::DOUBLE / nullif(quantity, 0) AS delivery_value,
       (quantity::BIGINT - cancelled_units - returned_units - return_requested_quantity)
           * order_item_amount::DOUBLE / nullif(quantity, 0) AS net_value
FROM order_items
