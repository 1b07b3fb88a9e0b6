-- uses: limit_inputs, guarded_ratio, cheque_ledger_clean
SELECT *,
       (rank() OVER (ORDER BY reattempt_pct) - 1) / count(*) OVER () AS reattempt_rank,
       (rank() OVER (ORDER BY return_pct) - 1) / count(*) OVER () AS return_rank,
       (rank() OVER (ORDER BY repay_days) - 1) / count(*) OVER () AS repay_rank,
       (rank() OVER (ORDER BY everBouncedCount) - 1) / count(*) OVER () AS cheque_bounce_rank,
       (rank() OVER (ORDER BY creditEverBouncedCount) - 1) / count(*) OVER () AS credit_bounce_rank
FROM (SELECT bid, limit_inputs.reattempt_pct, coalesce(return_pct, 0) AS return_pct,
             coalesce(repay_days, 0) AS repay_days, everBouncedCount, creditEverBouncedCount
      FROM limit_inputs
      LEFT JOIN guarded_ratio USING (bid)
      LEFT JOIN (SELECT bid, sum(repldays)::DOUBLE / count(*) AS repay_days
                 FROM cheque_ledger_clean
                 WHERE custBounce = 1 AND repldays > 0
                 GROUP BY bid) USING (bid))
