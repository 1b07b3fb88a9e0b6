-- uses: numbered_cheques
SELECT bid, cheque_number, amount, count(*) AS entries, min(sheet_row) AS first_row, max(sheet_row) AS last_row,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_value,
       greatest(count(*) FILTER (custBounce = 1) - 1, 0) AS excess_bounces
FROM numbered_cheques
WHERE bid <> '' AND amount IS NOT NULL
GROUP BY bid, cheque_number, amount
HAVING count(*) > 1
