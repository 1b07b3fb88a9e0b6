-- uses: cheque_ledger_clean
SELECT bid, count(date) AS totalChequesEver, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS totalChequesValue,
       avg(repldays) AS avgRepayTime
FROM cheque_ledger_clean
GROUP BY bid
