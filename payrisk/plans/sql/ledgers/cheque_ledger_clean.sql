-- uses: clean_dates, clean_amounts, clean_digits, bounce_reason_labels
SELECT sheet_row, date, coalesce(bid, '') AS bid, clean_amounts.amount,
       coalesce(final_status, '') AS finalstatus, bouncereason, repldays, custBounce
FROM cheque_ledger
JOIN clean_dates USING (sheet_row)
JOIN clean_amounts USING (sheet_row)
JOIN clean_digits USING (sheet_row)
JOIN bounce_reason_labels ON reason_text = coalesce(bounce_reason, '')
WHERE replace(cheque_ledger.amount, ',', '') <> ''
