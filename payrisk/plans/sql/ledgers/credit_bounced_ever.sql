-- uses: credit_ledger_clean
SELECT bid, count(*) AS creditEverBouncedCount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS creditEverBouncedValue
FROM credit_ledger_clean
WHERE ever_bounced = 'Yes'
GROUP BY bid
