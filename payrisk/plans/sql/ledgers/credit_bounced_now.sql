-- uses: credit_ledger_clean
SELECT bid, count(*) AS currCreditBouncedCount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS currCreditBouncedValue
FROM credit_ledger_clean
WHERE status = 'Bounced'
GROUP BY bid
