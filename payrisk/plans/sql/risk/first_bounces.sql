-- uses: business_spine, cheque_ledger_clean
SELECT bid, min(date) AS first_bounce
FROM cheque_ledger_clean
JOIN business_spine USING (bid)
WHERE custBounce = 1
GROUP BY bid
