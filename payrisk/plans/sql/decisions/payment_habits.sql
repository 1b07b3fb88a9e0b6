-- uses: daily_limits
SELECT bid, deliver, maxChequeAmountToday, credit_limit_today,
       totalChequesEver >= 5 OR (totalChequesEver > 1 AND order_dates <= 5) AS cheque_habit,
       creditActive = 'yes' AND creditEverUseCount >= 3 AS credit_habit
FROM daily_limits
