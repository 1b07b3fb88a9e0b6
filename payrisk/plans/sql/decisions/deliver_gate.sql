-- uses: daily_limits
SELECT bid, deliver FROM daily_limits
