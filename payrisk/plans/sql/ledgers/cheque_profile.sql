-- uses: business_spine, cheque_totals, cheque_outstanding, cheque_bounced_now, cheque_bounced_ever, grandfather_max
SELECT bid, coalesce(COLUMNS(* EXCLUDE (bid)), 0)
FROM business_spine
LEFT JOIN cheque_totals USING (bid)
LEFT JOIN cheque_outstanding USING (bid)
LEFT JOIN cheque_bounced_now USING (bid)
LEFT JOIN cheque_bounced_ever USING (bid)
LEFT JOIN grandfather_max USING (bid)
