SELECT order_item_id, businessid AS bid, src_created_time::DATE AS order_date,
       quantity::BIGINT - cancelled_units - returned_units - return_requested_quantity AS net_units,
       net_units * order_item_amount::DOUBLE / nullif(quantity, 0) AS net_value,
       distributed
FROM order_items
JOIN buyers ON customerid = buyer_id
JOIN businesses USING (businessid)
JOIN listings USING (listing_id)
WHERE sp_id IS NOT NULL AND product_id IS NOT NULL AND pvid IS NOT NULL
