-- uses: credit_ledger_clean
SELECT bid, count(*) AS creditEverUseCount, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS creditEverUseValue,
       avg(repayDays) AS creditAvgRepayDays, avg(repayAttempts) AS creditAvgRepayAttempts
FROM credit_ledger_clean
GROUP BY bid
