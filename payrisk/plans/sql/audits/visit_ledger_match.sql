-- uses: numbered_cheques
SELECT taken.*, sheet_row IS NOT NULL AS recorded, sheet_row, amount, (date - attempt_date)::INT AS lag_days
FROM (SELECT DISTINCT store_id AS bid, attempt_date,
             ltrim(regexp_replace(cheque, '[^0-9]', '', 'g'), '0') AS cheque_number
      FROM store_visits
      WHERE store_id IS NOT NULL AND attempt_date IS NOT NULL AND cheque_number <> '') taken
LEFT JOIN numbered_cheques entry
       ON entry.bid = taken.bid AND entry.cheque_number = taken.cheque_number
      AND date BETWEEN attempt_date AND attempt_date + 7
QUALIFY row_number() OVER (PARTITION BY taken.bid, attempt_date, taken.cheque_number ORDER BY date, sheet_row) = 1
