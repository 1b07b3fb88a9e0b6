-- uses: bounce_patterns
SELECT translate(trim(bounce_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS reason_text,
       count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM cheque_ledger
ANTI JOIN bounce_patterns ON regexp_matches(bounce_reason, pattern)
WHERE trim(bounce_reason, ' ') <> ''
GROUP BY reason_text
QUALIFY estimated_rows * 50 >= total_rows
