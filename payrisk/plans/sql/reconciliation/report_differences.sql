-- uses: current_report, legacy_view
-- One row per shop of the older report and column on which the new report does not agree.
SELECT bid, column_name
FROM (SELECT COLUMNS(*)::VARCHAR FROM current_report)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (bid)))) x
ANTI JOIN (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM legacy_view)
           UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (bid))))) y USING (bid, column_name, cell)
