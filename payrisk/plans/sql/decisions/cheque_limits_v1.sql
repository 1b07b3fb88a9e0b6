-- uses: shop_standing
SELECT bid, exceptions, deliver, creditActive, reattempt_pct, totalEverBounced,
       CASE WHEN creditActive = 'yes' THEN 'no'
            WHEN exceptions = 'WL' THEN 'yes'
            WHEN barred OR reattempt_pct > 0.25 THEN 'no'
            ELSE 'yes' END AS takeCheque,
       if(takeCheque = 'no', 0, cheque_ceiling)::DECIMAL(28, 2) AS maxChequeAmountToday
FROM shop_standing
