-- uses: all_credit_changes
SELECT * FROM all_credit_changes WHERE why_reason <> 'Not Activated for Credit'
