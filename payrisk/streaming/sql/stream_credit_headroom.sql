-- uses: active_credit_terms, credit_outstanding
SELECT *, (creditOverallLimit - open_value)::DECIMAL(28, 2) AS headroom, headroom < 0 AS overdrawn
FROM (SELECT bid, coalesce(creditOverallLimit, 0) AS creditOverallLimit,
             coalesce(currCreditOutsCount, 0) AS open_collections, coalesce(currCreditOutsValue, 0) AS open_value
      FROM active_credit_terms
      LEFT JOIN credit_outstanding USING (bid))
