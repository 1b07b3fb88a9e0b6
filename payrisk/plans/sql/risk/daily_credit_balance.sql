-- uses: credit_ledger_clean
SELECT balance_date, count(bid) AS open_collections, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS open_value,
       count(DISTINCT bid) AS shops_owing
FROM (SELECT unnest(generate_series(DATE '2016-06-01', DATE '2017-11-28', INTERVAL 1 DAY))::DATE AS balance_date)
LEFT JOIN credit_ledger_clean
       ON cheque_collected_date <= balance_date
      AND (status <> 'Cleared' OR balance_date - cheque_collected_date < repayDays)
GROUP BY balance_date
