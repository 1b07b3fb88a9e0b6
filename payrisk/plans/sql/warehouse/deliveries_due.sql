-- uses: deliveries_by_day
SELECT bid, displayname AS storename, phonenumber, order_value
FROM deliveries_by_day
LEFT JOIN businesses ON businessid = bid
WHERE delivery_day = DATE '2017-11-28'
