-- uses: cheque_ledger_clean
SELECT cheque.*, ltrim(regexp_replace(cheque_no, '[^0-9]', '', 'g'), '0') AS cheque_number
FROM cheque_ledger_clean cheque
JOIN cheque_ledger USING (sheet_row)
WHERE cheque_number <> ''
