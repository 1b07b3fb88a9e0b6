-- uses: cheque_ledger_clean
SELECT sheet_row, bid, bouncereason, custBounce FROM cheque_ledger_clean
