-- uses: audit_dump, lost_cheque_usage, credit_ledger_clean
SELECT *
FROM audit_dump
JOIN lost_cheque_usage USING (bid)
LEFT JOIN (SELECT bid, count(net_collection_amount) AS net_collection_amount_count,
                  coalesce(sum(net_collection_amount), 0)::DECIMAL(28, 2) AS net_collection_amount_sum
           FROM credit_ledger_clean
           WHERE cheque_collected_date > DATE '2017-10-28'
           GROUP BY bid) USING (bid)
