-- uses: daily_limits, recode_export_values
SELECT bid AS BusinessId, storename AS "Business Name", '' AS chequeProfileId, '' AS creditProfileId,
       coded.takeCheque AS eligibleForCheque, maxChequeAmountToday AS currentChequeLimit,
       maxChequeAmountToday AS maxChequeLimit, currOutsCount AS outstandingBouncedCheques,
       currOutsValue AS outstandingBouncedChequesAmount, everBouncedCount AS totalBouncedCheques,
       coded.takeCredit AS eligibleForCredit, coded.creditProduct AS creditProvider,
       credit_limit_today AS currentCreditLimit, creditOverallLimit AS totalCreditLimit, creditTransactionLimit,
       currCreditBouncedCount AS bouncedPDC, currCreditOutsCount AS outstandingPDC,
       currCreditOutsValue AS outstandingPDCAmount,
       '' AS cheque_createdTime, '' AS cheque_lastUpdatedTime, '' AS cheque_lastUpdatedBy,
       '' AS credit_createdTime, '' AS credit_lastUpdatedTime, '' AS credit_lastUpdatedBy
FROM daily_limits
JOIN recode_export_values coded USING (bid)
