-- uses: cheque_ledger_clean
SELECT bid, count(*) AS currBouncedCount, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS currBouncedValue
FROM cheque_ledger_clean
WHERE finalstatus = 'Bounced' AND custBounce = 1
GROUP BY bid
