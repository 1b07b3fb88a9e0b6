-- uses: credit_ledger_clean
SELECT bid, count(*) AS currCreditOutsCount, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS currCreditOutsValue
FROM credit_ledger_clean
WHERE status <> 'Cleared'
GROUP BY bid
