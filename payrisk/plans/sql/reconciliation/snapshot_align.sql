-- uses: current_report, legacy_view, shop_standing
SELECT bid_x AS bid, x.* EXCLUDE (bid_x), y.* EXCLUDE (bid_y), creditActive, totalEverBounced, reattempt_pct
FROM (SELECT COLUMNS('(.+)') AS '\1_x' FROM current_report) x
LEFT JOIN (SELECT COLUMNS('(.+)') AS '\1_y' FROM legacy_view) y ON bid_y = bid_x
LEFT JOIN shop_standing ON shop_standing.bid = bid_x
