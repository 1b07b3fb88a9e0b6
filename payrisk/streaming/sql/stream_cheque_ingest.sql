-- uses: cheque_ledger_clean
SELECT cleaned.*, cleaned.amount IS NULL OR (date IS NULL AND coalesce(cheque_date, '') <> '') AS needs_review
FROM cheque_ledger_clean cleaned
JOIN cheque_ledger USING (sheet_row)
