-- Every distinct text in a numeric column of the three sheets, read as money and by its digits.
SELECT cell,
       CASE WHEN regexp_full_match(replace(cell, ',', ''), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(replace(cell, ',', '') AS DECIMAL(18, 2)) END AS money,
       try_cast('0' || regexp_replace(cell, '[^0-9]', '', 'g') AS BIGINT) AS digits
FROM (SELECT unnest([amount, replacement_days]) AS cell FROM cheque_ledger
      UNION SELECT unnest([transactional_limit, overall_limit]) FROM credit_accounts
      UNION SELECT unnest([cumulative_amount, net_collection_amount, days_to_repay, collection_attempts])
            FROM credit_ledger
      UNION SELECT '')
