-- uses: order_item_facts, order_history, guarded_ratio
SELECT bid, extra_rows, order_value, order_value_once, reattempt_pct,
       if(attempted_orderitems = 0, 0, reattempted / attempted_orderitems) AS reattempt_pct_once,
       reattempt_pct > 0.25 AND reattempt_pct_once <= 0.25 AS crosses_threshold
FROM (SELECT bid, count(*) - count(DISTINCT order_item_id) AS extra_rows,
             count(DISTINCT order_item_id) FILTER (reattempt_quantity > 0) AS reattempted
      FROM order_item_facts
      GROUP BY bid)
JOIN (SELECT bid, sum(net_value) AS order_value_once
      FROM (SELECT DISTINCT bid, order_item_id, net_value FROM order_item_facts)
      GROUP BY bid) USING (bid)
JOIN order_history USING (bid)
JOIN guarded_ratio USING (bid)
WHERE extra_rows > 0
