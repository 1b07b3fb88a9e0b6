-- uses: legacy_report_clean
WITH days AS (
    SELECT report_date, row_number() OVER (ORDER BY report_date) AS edition,
           lead(report_date) OVER (ORDER BY report_date) AS next_day
    FROM (SELECT DISTINCT report_date FROM legacy_report_clean)
), listed AS (
    SELECT *, edition - row_number() OVER (PARTITION BY bid, note, deliver, takecheck, take_credit
                                           ORDER BY report_date) AS run
    FROM legacy_report_clean
    JOIN days USING (report_date)
)
SELECT bid, min(report_date) AS valid_from, last(next_day ORDER BY report_date) AS valid_to,
       valid_to IS NULL AS is_current, note, deliver, takecheck, take_credit
FROM listed
GROUP BY bid, note, deliver, takecheck, take_credit, run
