-- uses: daily_limits
SELECT bid, creditActive, takeCredit FROM daily_limits
