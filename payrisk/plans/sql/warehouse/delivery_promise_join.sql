-- uses: delivery_due_filter, prorated_value, cheque_usage_days
SELECT order_item_id, businessid AS bid, displayname AS storename, phonenumber,
       coalesce(cheque_customer, false) AS cheque_customer, copies, due.promises, delivery_value
FROM delivery_due_filter due
JOIN (SELECT DISTINCT * FROM prorated_value) USING (order_item_id)
JOIN buyers ON customerid = buyer_id
LEFT JOIN businesses USING (businessid)
LEFT JOIN cheque_usage_days habit ON habit.bid = businessid
