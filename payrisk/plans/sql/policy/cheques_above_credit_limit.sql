-- uses: daily_limits, recent_cheques
SELECT bid, creditProduct, creditTransactionLimit, count(*) AS recent_cheques, max(amount) AS largest_cheque,
       count(*) FILTER (amount > creditTransactionLimit) AS cheques_above,
       sum(greatest(amount::DECIMAL(28, 2) - creditTransactionLimit, 0))::DECIMAL(28, 2) AS shortfall
FROM daily_limits
JOIN recent_cheques USING (bid)
WHERE creditActive = 'yes'
GROUP BY ALL
