-- uses: order_item_facts
SELECT bid,
       count(DISTINCT order_date) FILTER (net_units > 0) AS order_dates,
       if(abs(sum(net_value)) <= 1e-12 * sum(abs(net_value)), 0, sum(net_value)) AS order_value,
       sum(net_value) FILTER (distributed) AS fmcg_sales,
       count(*) FILTER (reattempt_quantity > 0) AS reattempt_orderitems,
       count(*) FILTER (return_quantity > 0 AND NOT isfillrate) AS return_orderitems,
       count(DISTINCT order_item_id) FILTER (attempted) AS attempted_orderitems
FROM order_item_facts
GROUP BY bid
