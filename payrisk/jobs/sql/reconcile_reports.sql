-- uses: cheque_change_v0, credit_change, lost_cheque_usage
SELECT 'chequeStatusChanged' AS result_table, bid, takeChequeStatus AS status, why_reason FROM cheque_change_v0
UNION ALL BY NAME
SELECT 'creditStatusChanged' AS result_table, bid, takeCreditStatus AS status, why_reason FROM credit_change
UNION ALL BY NAME
SELECT 'ChequeUsersWhoLose' AS result_table, * FROM lost_cheque_usage
