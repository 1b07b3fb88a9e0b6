-- uses: cheque_ledger_clean, bounce_patterns, daily_limits
WITH rules AS (
    SELECT priority, pattern, fault FROM bounce_patterns
    UNION ALL VALUES (10, 'closed', 1), (11, 'stopped', 1), (12, 'no funds', 1)
), flags AS (
    SELECT sheet_row, coalesce(arg_min(fault, priority), 0) AS flag
    FROM cheque_ledger LEFT JOIN rules ON regexp_matches(bounce_reason, pattern, 'i') GROUP BY sheet_row
), figures AS (
    SELECT bid, count(*) FILTER (flag <> custBounce) AS reflagged_cheques, count(*) FILTER (flag = 1) AS bounces,
           count(*) FILTER (flag = 1 AND finalstatus = 'Bounced') AS unpaid,
           max(amount) FILTER (flag = 0 AND date < DATE '2017-04-01') AS largest
    FROM cheque_ledger_clean JOIN flags USING (sheet_row) GROUP BY bid HAVING reflagged_cheques > 0
), standing AS (
    SELECT *, unpaid + currCreditBouncedCount > 0 AS blocked,
           exceptions = 'BL' OR blocked OR bounces + creditEverBouncedCount > 5 AS barred
    FROM figures JOIN daily_limits USING (bid)
)
SELECT bid, reflagged_cheques, everBouncedCount AS everBouncedCount_before, bounces AS everBouncedCount_after,
       deliver AS deliver_before, if(blocked, 'no', 'yes') AS deliver_after,
       takeCheque AS takeCheque_before,
       if(exceptions = 'WL' OR NOT (barred OR bounces >= 3), 'yes', 'no') AS takeCheque_after,
       maxChequeAmountToday AS maxChequeAmountToday_before,
       CASE WHEN takeCheque_after = 'no' THEN 0
            WHEN largest > 30000 THEN ((largest::DECIMAL(28, 2) * 100)::HUGEINT + 99999) // 100000 * 1000
            WHEN order_dates > 4 THEN 30000
            ELSE 10000 END::DECIMAL(28, 2) AS maxChequeAmountToday_after,
       takeCredit AS takeCredit_before,
       if(creditActive = 'yes' AND (exceptions = 'WL' OR NOT barred), 'yes', 'no') AS takeCredit_after,
       credit_limit_today AS credit_limit_today_before,
       if(takeCredit_after = 'no', 0, least(creditTransactionLimit, creditOverallLimit - currCreditOutsValue))
           ::DECIMAL(28, 2) AS credit_limit_today_after
FROM standing
