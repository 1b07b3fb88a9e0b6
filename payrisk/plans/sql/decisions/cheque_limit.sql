-- uses: daily_limits
SELECT bid, takeCheque, grandpaMax, order_dates, maxChequeAmountToday FROM daily_limits
