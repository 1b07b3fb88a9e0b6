-- uses: daily_limits
SELECT bid, takeCheque FROM daily_limits
