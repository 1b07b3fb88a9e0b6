-- uses: trust_factors, limit_inputs, cheque_ledger_clean
SELECT bid, if(has_history, 100 - list_sum(lost), NULL) AS trust_score,
       ['reattempt_pct', 'return_pct', 'repay_days', 'everBouncedCount', 'creditEverBouncedCount']
           [list_position(lost, if(list_max(lost) > 0, list_max(lost), -1))] AS weakest_factor,
       has_history, reattempt_pct, return_pct, repay_days, everBouncedCount, creditEverBouncedCount
FROM (SELECT *, [reattempt_rank * 15, return_rank * 10, repay_rank * 20, cheque_bounce_rank * 30,
                 credit_bounce_rank * 25] AS lost,
             bid IN (SELECT bid FROM limit_inputs WHERE order_dates > 0 OR creditEverUseCount > 0
                     UNION SELECT bid FROM cheque_ledger_clean) AS has_history
      FROM trust_factors)
