-- uses: daily_limits
SELECT *, maxChequeAmountToday AS maxChequeAmountAccepted, 'NoPenaltyData' AS paidPenalty FROM daily_limits
