-- uses: legacy_report_clean
SELECT * EXCLUDE (report_date) FROM legacy_report_clean WHERE report_date = DATE '2017-11-28'
