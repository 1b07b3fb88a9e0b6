-- uses: number_cells
SELECT sheet_row, replacement_days AS typed, digits AS repldays
FROM cheque_ledger
JOIN number_cells ON cell = coalesce(replacement_days, '')
