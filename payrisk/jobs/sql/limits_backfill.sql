-- uses: shop_standing, order_item_enrich, cheque_ledger_clean, credit_ledger_clean
WITH calendar AS (
    SELECT bid, DATE '2017-04-01' + range::INT AS today FROM shop_standing, range(242)
), ordered AS (
    SELECT bid, today, count(DISTINCT order_date) AS order_days
    FROM calendar JOIN (SELECT DISTINCT bid, order_date FROM order_item_enrich WHERE net_units > 0) USING (bid)
    WHERE order_date <= today GROUP BY ALL
), by_cheque AS (
    SELECT bid, today, sum(custBounce) AS cheque_bounces,
           sum(custBounce) FILTER (finalstatus = 'Bounced' OR (finalstatus = 'Replaced' AND today - date < repldays))
               AS open_cheques,
           max(amount) FILTER (custBounce = 0 AND date < DATE '2017-04-01') AS largest
    FROM calendar JOIN cheque_ledger_clean USING (bid) WHERE date IS NULL OR date <= today GROUP BY ALL
), on_credit AS (
    SELECT bid, today, count(*) FILTER (ever_bounced = 'Yes') AS credit_bounces,
           count(*) FILTER (state = 'Bounced') AS open_credit, sum(amount) FILTER (state <> 'Cleared') AS debt
    FROM (SELECT *, if(status = 'Cleared' AND today - cheque_collected_date < repayDays,
                       if(ever_bounced = 'Yes', 'Bounced', 'Pending'), status) AS state
          FROM calendar JOIN credit_ledger_clean USING (bid))
    WHERE cheque_collected_date IS NULL OR cheque_collected_date <= today GROUP BY ALL
), standing AS (
    SELECT bid, today, exceptions, creditActive, order_days, largest, coalesce(cheque_bounces, 0) AS bounces,
           least(purchase_ceiling, creditOverallLimit - coalesce(debt, 0)) AS room,
           coalesce(open_cheques, 0) + coalesce(open_credit, 0) > 0 AS blocked,
           exceptions = 'BL' OR blocked OR bounces + coalesce(credit_bounces, 0) > 5 AS refused
    FROM calendar JOIN shop_standing USING (bid)
    LEFT JOIN ordered USING (bid, today) LEFT JOIN by_cheque USING (bid, today) LEFT JOIN on_credit USING (bid, today)
), decided AS (
    SELECT bid, today, if(blocked, 'no', 'yes') AS deliver,
           if(exceptions = 'WL' OR NOT (refused OR bounces >= 3), 'yes', 'no') AS takeCheque,
           CASE WHEN takeCheque = 'no' THEN 0
                WHEN largest > 30000 THEN ((largest::DECIMAL(28, 2) * 100)::HUGEINT + 99999) // 100000 * 1000
                WHEN order_days > 4 THEN 30000
                ELSE 10000 END::DECIMAL(28, 2) AS maxChequeAmountToday,
           if(creditActive = 'yes' AND (exceptions = 'WL' OR NOT refused), 'yes', 'no') AS takeCredit,
           if(takeCredit = 'no', 0, room)::DECIMAL(28, 2) AS credit_limit_today
    FROM standing
), runs AS (
    SELECT *, today - row_number() OVER (
        PARTITION BY bid, deliver, takeCheque, maxChequeAmountToday, takeCredit, credit_limit_today ORDER BY today
    )::INT AS run
    FROM decided
)
SELECT bid, min(today) AS first_day, max(today) AS last_day,
       deliver, takeCheque, maxChequeAmountToday, takeCredit, credit_limit_today
FROM runs
GROUP BY bid, run, deliver, takeCheque, maxChequeAmountToday, takeCredit, credit_limit_today
