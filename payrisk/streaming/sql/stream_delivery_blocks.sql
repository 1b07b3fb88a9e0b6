-- uses: daily_limits, cheque_ledger_clean, credit_ledger_clean
SELECT bid, exceptions, totalBouncedOutstanding, everBouncedCount, creditEverBouncedCount, deliver, takeCheque
FROM daily_limits
WHERE bid IN (SELECT bid FROM cheque_ledger_clean UNION SELECT bid FROM credit_ledger_clean)
