SELECT businessid AS bid, src_created_time::DATE AS order_date, count(*) AS order_lines,
       coalesce(sum((quantity::BIGINT - cancelled_units) * order_item_amount::DOUBLE / nullif(quantity, 0)), 0)
           AS order_value
FROM (SELECT DISTINCT * FROM order_items)
JOIN buyers ON customerid = buyer_id
WHERE src_created_time IS NOT NULL AND NOT istestcustomer AND businessid IS NOT NULL AND customerid <> 'C8'
GROUP BY ALL
