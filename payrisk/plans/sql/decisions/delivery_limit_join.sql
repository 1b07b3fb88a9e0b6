-- uses: deliveries_due, daily_limits
SELECT delivery.*, deliver, takeCheque, maxChequeAmountToday, takeCredit, credit_limit_today,
       currBouncedCount, currBouncedValue, currCreditBouncedCount, currCreditBouncedValue,
       creditActive, creditProduct, creditEverUseCount, totalChequesEver, exceptions, order_dates,
       NULL::TEXT AS callRequired, NULL::TEXT AS callReason,
       NULL::TEXT AS cdName, NULL::TEXT AS calledTimestamp, NULL::TEXT AS custResponse
FROM deliveries_due delivery
LEFT JOIN daily_limits USING (bid)
