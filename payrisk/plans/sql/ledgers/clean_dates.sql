-- uses: ledger_dates
SELECT sheet_row, cheque_date AS typed, parsed_date AS date
FROM cheque_ledger
LEFT JOIN ledger_dates ON date_text = cheque_date
