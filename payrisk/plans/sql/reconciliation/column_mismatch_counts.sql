-- uses: legacy_view, report_differences
SELECT column_name, count(bid) AS mismatches
FROM (SELECT count(COLUMNS(* EXCLUDE (bid))) FROM legacy_view) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
LEFT JOIN report_differences USING (column_name)
GROUP BY column_name
