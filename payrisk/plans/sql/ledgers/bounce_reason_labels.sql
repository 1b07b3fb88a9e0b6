-- uses: bounce_patterns
SELECT reason_text, ledger_rows,
       coalesce(arg_min(standard_label, priority), nullif(reason_text, ''), 'NA') AS bouncereason,
       coalesce(arg_min(fault, priority), 0) AS custBounce
FROM (SELECT coalesce(bounce_reason, '') AS reason_text, count(*) AS ledger_rows FROM cheque_ledger GROUP BY 1)
LEFT JOIN bounce_patterns ON regexp_matches(reason_text, pattern)
GROUP BY reason_text, ledger_rows
