-- uses: deliveries_by_day, payment_habits
SELECT delivery_day, bid, phonenumber, order_value,
       CASE WHEN deliver = 'no' THEN 'Bounced Cheques Outstanding'
            WHEN cheque_habit AND credit_habit AND due >= 2 * credit_limit_today
                THEN 'Credit and Cheque Limits Insufficient'
            WHEN cheque_habit AND due >= maxChequeAmountToday THEN 'Cheque Limit Insufficient'
            WHEN credit_habit AND due >= credit_limit_today THEN 'Credit Limit Insufficient' END AS callReason
FROM (SELECT *, order_value::DECIMAL(36, 2) AS due FROM deliveries_by_day)
JOIN payment_habits USING (bid)
WHERE callReason IS NOT NULL
