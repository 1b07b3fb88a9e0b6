-- uses: business_profile, order_history, guarded_ratio
SELECT shop.*, order_dates, order_value, reattempt_pct, return_pct, fmcg_share
FROM business_profile shop
LEFT JOIN (order_history JOIN guarded_ratio USING (bid)) ON bid = custbid
