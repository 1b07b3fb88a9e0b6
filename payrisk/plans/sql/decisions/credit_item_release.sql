-- uses: delivery_due_filter, daily_limits
WITH RECURSIVE lines AS (
    SELECT DISTINCT order_item_id, bid, src_created_time, credit_limit_today,
           (quantity::HUGEINT - cancelled_units) * (order_item_amount::DECIMAL(28, 2) * 100)::HUGEINT
               * sign(quantity) AS unit_cents,
           (2 * unit_cents + abs(quantity)) // (2 * abs(quantity::HUGEINT)) AS cents
    FROM order_items
    JOIN buyers ON customerid = buyer_id
    JOIN daily_limits ON bid = businessid
    WHERE order_item_id IN (SELECT order_item_id FROM delivery_due_filter)
      AND deliver = 'yes' AND takeCredit = 'yes' AND quantity <> 0
), queue AS (
    SELECT order_item_id, bid, credit_limit_today, (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS item_value,
           row_number() OVER (PARTITION BY bid ORDER BY src_created_time NULLS LAST, order_item_id) AS place
    FROM lines
    WHERE cents > 0
), walk AS (
    SELECT DISTINCT bid, 0::BIGINT AS place, false AS released, credit_limit_today AS remaining FROM queue
    UNION ALL
    SELECT queue.bid, queue.place, item_value <= remaining,
           (remaining - if(item_value <= remaining, item_value, 0))::DECIMAL(28, 2)
    FROM walk
    JOIN queue ON queue.bid = walk.bid AND queue.place = walk.place + 1
)
SELECT order_item_id, bid, item_value, released, remaining FROM queue JOIN walk USING (bid, place)
