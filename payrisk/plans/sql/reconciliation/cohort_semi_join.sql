-- uses: cheque_ledger_clean, cheque_change_v1
SELECT *
FROM cheque_ledger_clean
WHERE bid IN (SELECT bid FROM cheque_change_v1 WHERE why_reason = 'HasCreditNoCheque')
