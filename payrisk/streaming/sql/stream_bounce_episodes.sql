-- uses: cheque_ledger_clean
WITH bounces AS (
    SELECT bid, date, amount FROM cheque_ledger_clean WHERE custBounce = 1 AND bid <> '' AND date IS NOT NULL
), starts AS (
    SELECT DISTINCT bid, date AS first_date
    FROM bounces
    WHERE NOT EXISTS (SELECT * FROM bounces earlier
                      WHERE earlier.bid = bounces.bid AND bounces.date - earlier.date BETWEEN 1 AND 14)
)
SELECT bounces.bid, first_date, max(date) AS last_date, count(*) AS bounces,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS bounced_value
FROM bounces
ASOF JOIN starts ON starts.bid = bounces.bid AND date >= first_date
GROUP BY ALL
