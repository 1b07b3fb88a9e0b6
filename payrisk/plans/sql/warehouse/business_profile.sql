-- uses: business_exclusions, exception_tag
SELECT DISTINCT bid AS custbid, storename, exceptions, onboard_date, businesstype, businesssubtype,
       a.address.addresslocality AS addresslocality
FROM business_exclusions
JOIN exception_tag USING (bid)
LEFT JOIN (SELECT businessid, unnest(addresses) AS address FROM businesses) a
       ON a.businessid = bid AND a.address.addresstype = 'SHIPPING'
