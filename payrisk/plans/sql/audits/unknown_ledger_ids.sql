-- uses: cheque_ledger_clean, credit_ledger_clean
SELECT typed_id, ledger_rows, open_bounces, businessid AS suggested_bid
FROM (SELECT bid AS typed_id, count(*) AS ledger_rows, count(*) FILTER (bounced) AS open_bounces,
             upper(regexp_replace(bid, '[^A-Za-z0-9]', '', 'g')) AS compact
      FROM (SELECT bid, finalstatus = 'Bounced' AND custBounce = 1 AS bounced FROM cheque_ledger_clean
            UNION ALL SELECT bid, status = 'Bounced' FROM credit_ledger_clean)
      WHERE bid <> '' AND bid NOT IN (SELECT businessid FROM businesses)
      GROUP BY bid)
LEFT JOIN businesses ON businessid = if(regexp_matches(compact, '^[0-9]'), 'B', '') || compact
