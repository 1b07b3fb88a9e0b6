-- uses: number_cells
SELECT businessid AS bid, 'yes' AS creditActive, per_purchase.money AS creditTransactionLimit,
       overall.money AS creditOverallLimit, coalesce(product, '') AS creditProduct
FROM credit_accounts
LEFT JOIN number_cells per_purchase ON per_purchase.cell = transactional_limit
LEFT JOIN number_cells overall ON overall.cell = overall_limit
WHERE account_status = 'ACTIVE' AND businessid <> ''
QUALIFY row_number() OVER (PARTITION BY businessid
                           ORDER BY overall.money NULLS FIRST, per_purchase.money NULLS FIRST, creditProduct) = 1
