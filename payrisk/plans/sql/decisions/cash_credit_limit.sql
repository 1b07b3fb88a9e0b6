-- uses: daily_limits
SELECT bid, creditProduct, creditTransactionLimit FROM daily_limits
