-- Every cell of the older system's reports, read as money.
SELECT sheet_row,
       try_cast(regexp_extract(replace(COLUMNS(* EXCLUDE (sheet_row, report_date)), ',', ''),
                               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(28, 2))
FROM legacy_report
