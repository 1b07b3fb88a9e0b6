-- uses: deliveries_due, payment_habits, call_list
SELECT bid, order_value, maxChequeAmountToday, credit_limit_today,
       CASE WHEN deliver = 'no' THEN 'Bounced Cheques Outstanding'
            WHEN cheque_habit AND credit_habit AND due >= maxChequeAmountToday + credit_limit_today
                THEN 'Credit and Cheque Limits Insufficient'
            WHEN cheque_habit AND due >= maxChequeAmountToday THEN 'Cheque Limit Insufficient'
            WHEN credit_habit AND due >= credit_limit_today THEN 'Credit Limit Insufficient'
            ELSE 'Call Not Required' END AS callReason,
       called IS NOT NULL AS called_before
FROM (SELECT bid, sum(order_value)::DECIMAL(36, 2) AS due, sum(order_value) AS order_value
      FROM deliveries_due GROUP BY bid)
JOIN (SELECT * REPLACE (greatest(credit_limit_today, 0) AS credit_limit_today) FROM payment_habits) USING (bid)
LEFT JOIN (SELECT DISTINCT bid, true AS called FROM call_list) USING (bid)
WHERE called_before OR callReason <> 'Call Not Required'
