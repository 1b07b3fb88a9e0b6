-- uses: visit_ledger_match
SELECT bid, attempt_date, cheque_number, (DATE '2017-11-28' - attempt_date)::INT AS days_waiting,
       days_waiting > 7 AS overdue
FROM visit_ledger_match
WHERE NOT recorded
