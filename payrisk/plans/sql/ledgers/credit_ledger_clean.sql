-- uses: number_cells, ledger_dates
SELECT sheet_row, cust_id AS bid, try_cast(gross.digits AS DECIMAL(18, 2)) AS amount,
       coalesce(confirmed_cleared, '') AS status, coalesce(ever_bounced, '') AS ever_bounced,
       waited.digits AS repayDays, tried.digits AS repayAttempts,
       parsed_date AS cheque_collected_date, net.money AS net_collection_amount
FROM credit_ledger ledger
JOIN number_cells gross ON gross.cell = coalesce(cumulative_amount, '')
JOIN number_cells waited ON waited.cell = coalesce(days_to_repay, '')
JOIN number_cells tried ON tried.cell = coalesce(collection_attempts, '')
LEFT JOIN number_cells net ON net.cell = ledger.net_collection_amount
LEFT JOIN ledger_dates ON date_text = ledger.cheque_collected_date
WHERE cust_id <> ''
