-- uses: snapshot_align, report_differences
SELECT aligned.*, coalesce(names, []) AS differing
FROM snapshot_align aligned
LEFT JOIN (SELECT bid, list(column_name) AS names FROM report_differences GROUP BY bid) USING (bid)
