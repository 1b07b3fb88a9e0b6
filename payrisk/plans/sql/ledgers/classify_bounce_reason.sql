-- uses: bounce_reason_labels
SELECT sheet_row, bounce_reason AS typed, bouncereason
FROM cheque_ledger
JOIN bounce_reason_labels ON reason_text = coalesce(bounce_reason, '')
