-- uses: daily_limits
SELECT bid, if(takeCheque = 'yes', 'TRUE', 'FALSE') AS takeCheque,
       if(takeCredit = 'yes', 'TRUE', 'FALSE') AS takeCredit,
       CASE creditProduct WHEN 'Lender-CASH' THEN 'LENDER_CASH' WHEN 'Lender-PDC' THEN 'LENDER_PDC'
                          WHEN '0' THEN '' ELSE creditProduct END AS creditProduct
FROM daily_limits
