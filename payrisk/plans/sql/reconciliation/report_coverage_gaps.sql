-- uses: current_report, legacy_report_clean, business_spine
SELECT bid,
       CASE WHEN listed.bid IS NULL THEN 'only_new' WHEN businessid IS NULL THEN 'unknown' ELSE 'excluded' END
           AS gap,
       if(businessid IS NULL, listed.storename, displayname) AS storename, last_listed
FROM current_report listed
FULL JOIN business_spine shop USING (bid)
LEFT JOIN businesses ON businessid = bid
LEFT JOIN (SELECT bid AS listed_bid, max(report_date) AS last_listed
           FROM legacy_report_clean
           WHERE report_date <= DATE '2017-11-28'
           GROUP BY bid) ON listed_bid = bid
WHERE listed.bid IS NULL OR shop.bid IS NULL
