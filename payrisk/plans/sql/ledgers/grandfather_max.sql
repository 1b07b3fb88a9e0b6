-- uses: cheque_ledger_clean
SELECT bid, max(amount) AS grandpaMax
FROM cheque_ledger_clean
WHERE date < DATE '2017-04-01' AND custBounce = 0 AND amount IS NOT NULL
GROUP BY bid
