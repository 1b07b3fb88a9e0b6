-- uses: order_history
SELECT bid,
       if(attempted_orderitems = 0, 0, reattempt_orderitems / attempted_orderitems) AS reattempt_pct,
       if(attempted_orderitems = 0, 0, return_orderitems / attempted_orderitems) AS return_pct,
       if(order_value = 0, 0, fmcg_sales / order_value) AS fmcg_share
FROM order_history
