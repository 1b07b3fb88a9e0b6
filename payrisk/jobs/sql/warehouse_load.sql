WITH copies AS (
    SELECT 'businesses' AS table_name, businessid AS id, count(*) AS n FROM businesses t GROUP BY id, t
    UNION ALL SELECT 'exception_lists', businessid, count(*) FROM exception_lists t GROUP BY 2, t
    UNION ALL SELECT 'buyers', customerid, count(*) FROM buyers t GROUP BY 2, t
    UNION ALL SELECT 'listings', listing_id::VARCHAR, count(*) FROM listings t GROUP BY 2, t
    UNION ALL SELECT 'order_items', order_item_id::VARCHAR, count(*) FROM order_items t GROUP BY 2, t
    UNION ALL SELECT 'item_attempts', orderitem_id::VARCHAR, count(*) FROM item_attempts t GROUP BY 2, t
    UNION ALL SELECT 'promises', promised_entity_id::VARCHAR, count(*) FROM promises t GROUP BY 2, t
    UNION ALL SELECT 'store_visits', store_id, count(*) FROM store_visits t GROUP BY 2, t
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(DISTINCT id) AS distinct_keys, count(n) AS distinct_rows
FROM (SELECT unnest(['businesses', 'exception_lists', 'buyers', 'listings', 'order_items', 'item_attempts',
                     'promises', 'store_visits']) AS table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
