SELECT date_trunc('month', src_created_time)::DATE AS order_month,
       CASE WHEN customerid IS NULL THEN 'no_buyer'
            WHEN businesses.businessid IS NULL THEN 'no_business'
            WHEN listings.listing_id IS NULL THEN 'no_listing'
            WHEN sp_id IS NULL THEN 'no_seller_product'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN pvid IS NULL THEN 'no_category'
            ELSE 'linked' END AS outcome,
       count(*) AS item_rows, coalesce(sum(order_item_amount), 0)::DECIMAL(28, 2) AS amount
FROM order_items
LEFT JOIN buyers ON customerid = buyer_id
LEFT JOIN businesses USING (businessid)
LEFT JOIN listings USING (listing_id)
GROUP BY 1, 2
