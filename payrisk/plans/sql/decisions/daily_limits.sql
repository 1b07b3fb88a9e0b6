-- uses: shop_standing
SELECT * EXCLUDE (totalEverBounced, barred, cheque_ceiling, purchase_ceiling)
         REPLACE (purchase_ceiling AS creditTransactionLimit),
       CASE WHEN exceptions = 'WL' THEN 'yes' WHEN barred OR everBouncedCount >= 3 THEN 'no' ELSE 'yes' END
           AS takeCheque,
       if(takeCheque = 'no', 0, cheque_ceiling)::DECIMAL(28, 2) AS maxChequeAmountToday,
       if(creditActive = 'yes' AND (exceptions = 'WL' OR NOT barred), 'yes', 'no') AS takeCredit,
       if(takeCredit = 'no', 0, least(purchase_ceiling, creditOverallLimit - currCreditOutsValue))::DECIMAL(28, 2)
           AS credit_limit_today
FROM shop_standing
