-- uses: first_bounces, order_item_enrich
SELECT bid, first_bounce,
       count(DISTINCT order_date) FILTER (first_bounce - order_date BETWEEN 1 AND 30) AS order_days_before,
       count(DISTINCT order_date) FILTER (order_date - first_bounce BETWEEN 1 AND 30) AS order_days_after,
       coalesce(sum(net_value) FILTER (first_bounce - order_date BETWEEN 1 AND 30), 0) AS value_before,
       coalesce(sum(net_value) FILTER (order_date - first_bounce BETWEEN 1 AND 30), 0) AS value_after
FROM first_bounces
LEFT JOIN (SELECT DISTINCT * FROM order_item_enrich WHERE net_units > 0) USING (bid)
WHERE first_bounce <= DATE '2017-10-28'
GROUP BY bid, first_bounce
