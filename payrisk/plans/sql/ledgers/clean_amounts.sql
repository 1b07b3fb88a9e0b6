-- uses: number_cells
SELECT sheet_row, ledger.amount AS typed, money AS amount
FROM cheque_ledger ledger
LEFT JOIN number_cells ON cell = ledger.amount
