-- uses: ledger_dates, number_cells
WITH cells AS (
    SELECT 'cheque_ledger' AS sheet, sheet_row, column_name, cell
    FROM cheque_ledger UNPIVOT (cell FOR column_name IN (cheque_date, amount, bid))
    UNION ALL
    SELECT 'credit_ledger', sheet_row, column_name, cell
    FROM credit_ledger
         UNPIVOT (cell FOR column_name IN (cheque_collected_date, cumulative_amount, net_collection_amount, cust_id))
    UNION ALL
    SELECT 'credit_accounts', sheet_row, column_name, cell
    FROM credit_accounts UNPIVOT (cell FOR column_name IN (transactional_limit, overall_limit, businessid))
)
SELECT sheet, sheet_row, column_name, cell,
       CASE WHEN column_name LIKE '%date' THEN if(parsed_date IS NULL, 'bad_date', NULL)
            WHEN column_name LIKE '%id' THEN if(businessid IS NULL, 'unknown_shop', NULL)
            WHEN money IS NULL THEN 'bad_amount' END AS problem
FROM cells
LEFT JOIN number_cells USING (cell)
LEFT JOIN ledger_dates ON date_text = cell
LEFT JOIN businesses ON businessid = cell
WHERE cell <> '' AND problem IS NOT NULL
