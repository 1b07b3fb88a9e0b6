-- uses: delivery_limit_join, calls_on_any_day
SELECT delivery.* EXCLUDE (callRequired, callReason, cdName, calledTimestamp, custResponse),
       if(needed.bid IS NULL, 'no', 'yes') AS callRequired,
       coalesce(needed.callReason, 'Call Not Required') AS callReason,
       '' AS cdName, '' AS calledTimestamp, '' AS custResponse
FROM delivery_limit_join delivery
LEFT JOIN calls_on_any_day needed
       ON needed.delivery_day = DATE '2017-11-28' AND needed.bid = delivery.bid
      AND needed.phonenumber IS NOT DISTINCT FROM delivery.phonenumber
