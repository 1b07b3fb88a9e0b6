-- uses: cheque_ledger_clean, cheque_profile, order_item_enrich
SELECT * EXCLUDE (grandpaMax),
       CASE WHEN prior_bounces >= 3 THEN 0
            WHEN grandpaMax > 30000 THEN ((grandpaMax::DECIMAL(28, 2) * 100)::HUGEINT + 99999) // 100000 * 1000
            WHEN prior_order_days > 4 THEN 30000
            ELSE 10000 END::DECIMAL(28, 2) AS limit_then,
       amount > limit_then AS over_limit
FROM (SELECT sheet_row, bid, date, amount, custBounce, grandpaMax,
             (SELECT count(*) FROM cheque_ledger_clean earlier
              WHERE earlier.bid = tested.bid AND earlier.date < tested.date AND earlier.custBounce = 1)
                 AS prior_bounces,
             (SELECT count(*) FROM (SELECT DISTINCT bid, order_date FROM order_item_enrich WHERE net_units > 0) o
              WHERE o.bid = tested.bid AND order_date < tested.date) AS prior_order_days
      FROM cheque_ledger_clean tested
      JOIN cheque_profile USING (bid)
      WHERE date >= DATE '2017-04-01' AND amount IS NOT NULL)
