SELECT report_date, strftime(report_date, '%b_%d_%Y') AS label,
       strftime(report_date, '%b_%-d_%Y') AS short_label, count(*) AS report_rows
FROM legacy_report
GROUP BY report_date
