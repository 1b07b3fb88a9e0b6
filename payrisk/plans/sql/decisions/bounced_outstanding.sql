-- uses: daily_limits
SELECT bid, currBouncedCount, currCreditBouncedCount, totalBouncedOutstanding FROM daily_limits
