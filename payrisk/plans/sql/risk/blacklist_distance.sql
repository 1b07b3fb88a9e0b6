-- uses: shop_links, exception_tag, linked_shop_groups
WITH RECURSIVE walks AS (
    SELECT bid, 0 AS hops, bid AS nearest_blacklisted FROM exception_tag WHERE exceptions = 'BL'
    UNION
    SELECT neighbour, hops + 1, nearest_blacklisted
    FROM walks
    JOIN shop_links USING (bid)
    JOIN linked_shop_groups USING (bid)
    WHERE hops < group_shops
)
SELECT bid, exceptions, hops, nearest_blacklisted
FROM walks
JOIN exception_tag USING (bid)
QUALIFY row_number() OVER (PARTITION BY bid ORDER BY hops, nearest_blacklisted) = 1
