-- uses: credit_ledger_clean, number_cells, daily_limits
SELECT bid, misread_rows, currCreditOutsValue, corrected_outstanding, credit_limit_today,
       if(takeCredit = 'no', 0,
          least(creditTransactionLimit, creditOverallLimit - corrected_outstanding))::DECIMAL(28, 2)
           AS corrected_limit
FROM (SELECT bid, count(*) FILTER (coalesce(money, amount) IS DISTINCT FROM amount) AS misread_rows,
             coalesce(sum(coalesce(money, amount)) FILTER (status <> 'Cleared'), 0)::DECIMAL(28, 2)
                 AS corrected_outstanding
      FROM credit_ledger_clean
      JOIN credit_ledger USING (sheet_row)
      LEFT JOIN number_cells ON cell = cumulative_amount
      GROUP BY bid)
JOIN daily_limits USING (bid)
WHERE misread_rows > 0
