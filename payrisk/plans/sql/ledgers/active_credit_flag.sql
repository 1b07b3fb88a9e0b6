SELECT DISTINCT businessid AS bid, 'yes' AS creditActive
FROM credit_accounts
WHERE account_status = 'ACTIVE' AND businessid <> ''
