-- uses: business_features, zero_fill, cheque_profile, active_credit_flag
SELECT coalesce(COLUMNS(*), '0')
FROM (SELECT DISTINCT custbid AS bid, storename, exceptions, order_dates, order_value, reattempt_pct
      FROM business_features)
JOIN zero_fill USING (bid)
JOIN cheque_profile USING (bid)
LEFT JOIN active_credit_flag USING (bid)
