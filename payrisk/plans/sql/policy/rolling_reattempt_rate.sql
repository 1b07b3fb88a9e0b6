-- uses: order_item_facts
SELECT period.bid, period.attempt_date,
       count(*) FILTER (reattempt_quantity > 0) AS reattempts,
       count(DISTINCT order_item_id) AS attempted_items,
       reattempts / attempted_items AS reattempt_pct,
       reattempt_pct > 0.25 AS over_threshold
FROM (SELECT DISTINCT bid, attempt_date FROM order_item_facts) period
JOIN order_item_facts fact
  ON fact.bid = period.bid AND fact.attempt_date BETWEEN period.attempt_date - 29 AND period.attempt_date
GROUP BY period.bid, period.attempt_date
