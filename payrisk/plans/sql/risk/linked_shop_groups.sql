-- uses: shop_links, exception_tag, cheque_profile
WITH RECURSIVE reachable AS (
    SELECT bid AS shop, bid FROM exception_tag
    UNION
    SELECT shop, neighbour FROM reachable JOIN shop_links USING (bid)
)
SELECT bid, group_id, count(*) OVER linked AS group_shops,
       count(*) FILTER (exceptions = 'BL') OVER linked AS group_blacklisted,
       (sum(everBouncedCount) OVER linked)::BIGINT AS group_bounces
FROM (SELECT shop AS bid, min(bid) AS group_id FROM reachable GROUP BY shop)
JOIN exception_tag USING (bid)
JOIN cheque_profile USING (bid)
WINDOW linked AS (PARTITION BY group_id)
