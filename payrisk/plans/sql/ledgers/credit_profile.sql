-- uses: business_spine, active_credit_terms, credit_bounced_now, credit_outstanding, credit_bounced_ever, credit_usage
SELECT * EXCLUDE (creditActive)
FROM business_spine
LEFT JOIN active_credit_terms USING (bid)
LEFT JOIN credit_bounced_now USING (bid)
LEFT JOIN credit_outstanding USING (bid)
LEFT JOIN credit_bounced_ever USING (bid)
LEFT JOIN credit_usage USING (bid)
