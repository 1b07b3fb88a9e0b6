-- uses: business_spine, cheque_ledger_clean
SELECT bid, firstChequeDate, bouncedFirstCheque
FROM business_spine
LEFT JOIN (SELECT bid, firstChequeDate, max(if(date = firstChequeDate, custBounce, 0)) AS bouncedFirstCheque
           FROM (SELECT *, min(date) OVER (PARTITION BY bid) AS firstChequeDate FROM cheque_ledger_clean)
           GROUP BY ALL) USING (bid)
