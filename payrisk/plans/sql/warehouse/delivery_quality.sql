-- uses: order_history
SELECT bid, reattempt_orderitems, return_orderitems, attempted_orderitems FROM order_history
