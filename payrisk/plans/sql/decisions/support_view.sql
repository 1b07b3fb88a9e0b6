-- uses: audit_dump
SELECT bid, storename, exceptions, deliver, takeCheque, maxChequeAmountToday, maxChequeAmountAccepted,
       currBouncedCount, currBouncedValue, paidPenalty, totalChequesEver, totalChequesValue,
       everBouncedCount, everBouncedValue, takeCredit, creditProduct, credit_limit_today,
       currCreditBouncedCount, currCreditBouncedValue, currCreditOutsCount, currCreditOutsValue,
       creditTransactionLimit, creditOverallLimit, creditEverBouncedCount, creditEverBouncedValue,
       creditEverUseCount, creditEverUseValue
FROM audit_dump
