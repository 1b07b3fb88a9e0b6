-- uses: business_spine, cheque_ledger_clean, credit_ledger_clean
WITH items AS (
    SELECT bid, 'cheque_collected' AS kind, date, amount FROM cheque_ledger_clean WHERE finalstatus = 'Collected'
    UNION ALL
    SELECT bid, 'cheque_bounced', date, amount FROM cheque_ledger_clean
    WHERE finalstatus = 'Bounced' AND custBounce = 1
    UNION ALL
    SELECT bid, 'credit', cheque_collected_date, amount FROM credit_ledger_clean WHERE status <> 'Cleared'
)
SELECT bid, kind,
       CASE WHEN days_old > 90 THEN '91+' WHEN days_old > 30 THEN '31-90' WHEN days_old > 7 THEN '8-30'
            WHEN days_old >= 0 THEN '0-7' ELSE 'unknown' END AS age_band,
       count(*) AS open_items, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS open_value
FROM (SELECT *, DATE '2017-11-28' - date AS days_old FROM items JOIN business_spine USING (bid))
GROUP BY ALL
