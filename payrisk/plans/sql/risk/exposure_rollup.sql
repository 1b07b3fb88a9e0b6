-- uses: shop_exposures
SELECT CASE grouping(businesstype, businesssubtype) WHEN 0 THEN 'subtype' WHEN 1 THEN 'type' ELSE 'total' END
           AS level,
       businesstype, businesssubtype, count(*) AS shops, count(*) FILTER (deliver = 'no') AS blocked_shops,
       coalesce(sum(in_cheques), 0)::DECIMAL(28, 2) AS cheque_exposure,
       coalesce(sum(in_credit), 0)::DECIMAL(28, 2) AS credit_exposure
FROM shop_exposures
GROUP BY ROLLUP (businesstype, businesssubtype)
