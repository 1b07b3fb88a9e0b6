-- uses: all_credit_changes
SELECT why_reason, count(*) AS shops, (row_number() OVER (ORDER BY count(*) DESC, why_reason))::INT AS position
FROM all_credit_changes
GROUP BY why_reason
