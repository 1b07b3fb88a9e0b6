-- uses: business_profile, shop_exposures
SELECT addresslocality,
       (row_number() OVER (PARTITION BY addresslocality ORDER BY exposure DESC, bid))::INT AS position,
       bid, exposure, exposure::DOUBLE / sum(exposure) OVER (PARTITION BY addresslocality) AS locality_share
FROM (SELECT bid, (in_cheques + in_credit)::DECIMAL(28, 2) AS exposure FROM shop_exposures)
JOIN business_profile ON custbid = bid
WHERE addresslocality IS NOT NULL AND exposure > 0
QUALIFY position <= 10
