-- uses: legacy_numbers, legacy_flag_normalise
WITH texts AS (
    SELECT sheet_row, report_date, coalesce(COLUMNS(* EXCLUDE (sheet_row, report_date)), '') FROM legacy_report
), counts AS (
    SELECT CASE WHEN COLUMNS(*) % 1 = 0 THEN try_cast(COLUMNS(*) AS BIGINT) END FROM legacy_numbers
)
SELECT t.report_date, t.bid, t.storename, t.note, flags.deliver, t.takecheck,
       n.maxcheckamountaccepted_today, n.maxcheckamountaccepted,
       c.bounced_check_outstanding, n.bounced_check_outstanding_amount, c.total_everbounced, n.cum_bounce_amount,
       t.hasclearedbounce, t.remainingtoclear, flags.take_credit, t.credit_product, n.credit_limit_today,
       c.pdc_bounced_cheques, c.pdc_oustanding_count, n.pdc_oustanding_amount, t.overall_credit_limit_available,
       try_cast(n.credit_transaction_limit AS DECIMAL(18, 2)) AS credit_transaction_limit,
       try_cast(n.credit_overall_limit AS DECIMAL(18, 2)) AS credit_overall_limit, t.oldbid
FROM texts t
JOIN legacy_numbers n USING (sheet_row)
JOIN counts c USING (sheet_row)
JOIN legacy_flag_normalise flags USING (sheet_row)
WHERE sheet_row IN (SELECT max(sheet_row) FROM legacy_report WHERE bid <> '' GROUP BY report_date, bid)
