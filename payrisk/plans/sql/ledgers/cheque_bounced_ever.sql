-- uses: cheque_ledger_clean
SELECT bid, count(*) AS everBouncedCount, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS everBouncedValue
FROM cheque_ledger_clean
WHERE custBounce = 1
GROUP BY bid
