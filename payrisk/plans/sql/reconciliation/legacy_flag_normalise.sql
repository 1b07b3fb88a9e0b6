-- uses: legacy_numbers
SELECT sheet_row, typed.deliver AS deliver_code, if(typed.deliver = 'no - call CD', 'no', 'yes') AS deliver,
       typed.take_credit AS take_credit_code, if(n.take_credit = 0, 'no', 'yes') AS take_credit
FROM legacy_report typed
JOIN legacy_numbers n USING (sheet_row)
