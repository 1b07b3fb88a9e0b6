-- uses: cheque_ledger_clean
SELECT bid, count(*) AS currOutsCount, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS currOutsValue
FROM cheque_ledger_clean
WHERE finalstatus = 'Collected'
GROUP BY bid
