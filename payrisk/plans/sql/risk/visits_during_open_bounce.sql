-- uses: cheque_ledger_clean
SELECT bid, attempt_date, visits, count(*) AS open_bounces,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS open_value, min(date) AS oldest_bounce
FROM (SELECT store_id AS bid, attempt_date, count(*) AS visits FROM store_visits GROUP BY ALL)
JOIN cheque_ledger_clean USING (bid)
WHERE custBounce = 1 AND bid <> '' AND attempt_date > date
  AND (finalstatus = 'Bounced' OR attempt_date - date < repldays)
GROUP BY ALL
