-- uses: business_spine
SELECT bid,
       CASE WHEN bid IN (SELECT businessid FROM exception_lists WHERE list_name = 'blacklist') THEN 'BL'
            WHEN bid IN (SELECT businessid FROM exception_lists WHERE list_name = 'whitelist') THEN 'WL'
            ELSE 'NONE' END AS exceptions
FROM business_spine
