-- uses: cheque_ledger_clean, business_spine
WITH observed AS (
    SELECT bouncereason, finalstatus = 'Bounced' AS unpaid, if(unpaid, DATE '2017-11-28' - date, repldays) AS days
    FROM cheque_ledger_clean SEMI JOIN business_spine USING (bid)
    WHERE custBounce = 1 AND date <= DATE '2017-11-28' AND (finalstatus = 'Bounced' OR repldays > 0)
), times AS (
    SELECT bouncereason, days,
           (SELECT count(*) FROM observed other
            WHERE other.bouncereason = observed.bouncereason AND other.days >= observed.days) AS at_risk,
           count(*) FILTER (NOT unpaid) AS repaid, count(*) FILTER (unpaid) AS still_open
    FROM observed GROUP BY bouncereason, days
)
SELECT *, 1 - product(1 - repaid / at_risk) OVER (PARTITION BY bouncereason ORDER BY days) AS recovered_share
FROM times
