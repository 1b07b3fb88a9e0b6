-- uses: daily_limits
SELECT bid, takeCredit, creditTransactionLimit, creditOverallLimit, currCreditOutsValue, credit_limit_today
FROM daily_limits
