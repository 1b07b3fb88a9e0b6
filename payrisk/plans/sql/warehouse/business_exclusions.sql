SELECT businessid AS bid, displayname AS storename, onboarddatenew::DATE AS onboard_date,
       businesstype, businesssubtype
FROM businesses
WHERE businessid <> 'B7' AND (displayname IS NULL OR displayname NOT IN ('Test', 'Testing'))
