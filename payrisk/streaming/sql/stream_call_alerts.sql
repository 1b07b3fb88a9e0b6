-- uses: call_list
SELECT bid, phonenumber, order_value, callReason FROM call_list
