-- uses: current_report, legacy_view
SELECT *
FROM (SELECT 'new' AS side, * FROM legacy_view UNION ALL SELECT 'current', * FROM current_report)
WHERE bid IN (SELECT bid FROM legacy_view WHERE note = 'WL')
