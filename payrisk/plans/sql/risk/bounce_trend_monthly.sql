-- uses: cheque_ledger_clean, bounce_patterns
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS cheque_month,
           coalesce(standard_label, if(bouncereason = 'NA', 'NA', 'Unmatched')) AS label,
           count(*) AS cheques, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM cheque_ledger_clean
    LEFT JOIN bounce_patterns ON standard_label = bouncereason
    WHERE date IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT *, cheques / sum(cheques) OVER (PARTITION BY cheque_month) AS share FROM months
)
SELECT *,
       (SELECT max(if(earlier.label = shares.label, earlier.share, 0)) FROM shares earlier
        WHERE earlier.cheque_month + INTERVAL 1 MONTH = shares.cheque_month) AS previous_share
FROM shares
