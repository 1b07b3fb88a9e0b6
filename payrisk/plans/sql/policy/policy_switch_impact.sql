-- uses: business_exclusions, daily_limits, cheque_limits_v1, recent_cheques
SELECT businesstype, v0.takeCheque AS take_v0, v1.takeCheque AS take_v1, count(*) AS shops,
       sum(v0.maxChequeAmountToday)::DECIMAL(28, 2) AS limit_v0,
       sum(v1.maxChequeAmountToday)::DECIMAL(28, 2) AS limit_v1,
       coalesce(sum(cheques), 0)::BIGINT AS recent_cheques, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS recent_value
FROM business_exclusions
JOIN daily_limits v0 USING (bid)
JOIN cheque_limits_v1 v1 USING (bid)
LEFT JOIN (SELECT bid, count(*) AS cheques, sum(amount) AS paid FROM recent_cheques GROUP BY bid) USING (bid)
GROUP BY ALL
