-- uses: daily_limits
SELECT bid, storename, exceptions AS note, deliver, takeCheque AS takecheck,
       maxChequeAmountToday AS maxcheckamountaccepted_today, maxChequeAmountToday AS maxcheckamountaccepted,
       currBouncedCount AS bounced_check_outstanding, currBouncedValue AS bounced_check_outstanding_amount,
       everBouncedCount AS total_everbounced, everBouncedValue AS cum_bounce_amount,
       'NoPenaltyData' AS hasclearedbounce, 'Removed' AS remainingtoclear,
       takeCredit AS take_credit, creditProduct AS credit_product, credit_limit_today,
       currCreditBouncedCount AS pdc_bounced_cheques, currCreditOutsCount AS pdc_oustanding_count,
       currCreditOutsValue AS pdc_oustanding_amount, 'Removed' AS overall_credit_limit_available,
       creditTransactionLimit AS credit_transaction_limit, creditOverallLimit AS credit_overall_limit,
       'Removed' AS oldbid
FROM daily_limits
