-- uses: limit_inputs
-- The inputs with the conditions that several rules share.
SELECT *,
       currBouncedCount + currCreditBouncedCount AS totalBouncedOutstanding,
       if(totalBouncedOutstanding > 0, 'no', 'yes') AS deliver,
       everBouncedCount + creditEverBouncedCount AS totalEverBounced,
       exceptions = 'BL' OR deliver = 'no' OR totalEverBounced > 5 AS barred,
       CASE WHEN grandpaMax > 30000 THEN ((grandpaMax::DECIMAL(28, 2) * 100)::HUGEINT + 99999) // 100000 * 1000
            WHEN order_dates > 4 THEN 30000
            ELSE 10000 END::DECIMAL(28, 2) AS cheque_ceiling,
       if(creditProduct = 'Lender-CASH', 15000, creditTransactionLimit)::DECIMAL(18, 2) AS purchase_ceiling
FROM limit_inputs
