-- uses: cheque_ledger_clean
SELECT bid, amount FROM cheque_ledger_clean WHERE date > DATE '2017-10-28' AND amount IS NOT NULL
