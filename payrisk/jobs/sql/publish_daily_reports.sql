-- uses: support_view, supply_chain_view, call_list
SELECT DATE '2017-11-28' AS as_of, bid, deliver, takeCheque, maxChequeAmountToday, takeCredit, credit_limit_today,
       eligibleForCheque, eligibleForCredit, creditProvider,
       (SELECT count(*) FROM call_list WHERE call_list.bid = support_view.bid) AS calls
FROM support_view
JOIN supply_chain_view ON BusinessId = bid
