-- uses: daily_limits
SELECT bid, deliver, maxChequeAmountToday, takeCredit, credit_limit_today,
       everBouncedCount + creditEverBouncedCount AS totalEverBounced,
       if(deliver = 'no' OR totalEverBounced > 5 OR everBouncedCount >= 3, 'no', 'yes') AS takeCheque_unlisted,
       if(deliver = 'no' OR totalEverBounced > 5 OR creditActive <> 'yes', 'no', 'yes') AS takeCredit_unlisted,
       takeCheque_unlisted <> takeCheque OR takeCredit_unlisted <> takeCredit AS needs_whitelist,
       (if(takeCheque_unlisted <> takeCheque, maxChequeAmountToday, 0)
        + if(takeCredit_unlisted <> takeCredit AND credit_limit_today > 0, credit_limit_today, 0))::DECIMAL(28, 2)
           AS granted_by_whitelist
FROM daily_limits
WHERE exceptions = 'WL'
