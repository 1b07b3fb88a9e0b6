-- uses: shop_standing, cheque_eligibility_v0
WITH grid AS (
    SELECT *, unnest([2, 4, 8]) AS order_days
    FROM (SELECT *, unnest([3, 4, 5, 6, 7]) AS total_bounces
          FROM (SELECT unnest([1, 2, 3, 4, 5]) AS cheque_bounces))
), trials AS (
    SELECT grid.*, takeCheque,
           exceptions = 'WL' OR NOT (exceptions = 'BL' OR deliver = 'no' OR totalEverBounced > total_bounces
                                     OR everBouncedCount >= cheque_bounces) AS accepted,
           CASE WHEN grandpaMax > 30000 THEN cheque_ceiling
                WHEN order_dates > order_days THEN 30000
                ELSE 10000 END AS allowed
    FROM grid
    LEFT JOIN (shop_standing JOIN cheque_eligibility_v0 USING (bid)) ON true
)
SELECT cheque_bounces, total_bounces, order_days,
       count(*) FILTER (accepted) AS eligible_shops,
       coalesce(sum(allowed) FILTER (accepted), 0)::DECIMAL(28, 2) AS total_limit,
       count(*) FILTER (accepted AND takeCheque = 'no') AS gained,
       count(*) FILTER (NOT accepted AND takeCheque = 'yes') AS lost
FROM trials
GROUP BY ALL
