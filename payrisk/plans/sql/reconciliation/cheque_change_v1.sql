-- uses: aligned_differences, cheque_eligibility_v1
SELECT bid, if(takecheck_x = 'yes', 'yes->no', 'no->yes') AS takeChequeStatus,
       CASE WHEN 'note' IN differing THEN 'changeInBL/WL'
            WHEN creditActive = 'yes' THEN 'HasCreditNoCheque'
            WHEN 'credit_product' IN differing THEN 'creditProductChange'
            WHEN 'bounced_check_outstanding' IN differing THEN 'BouncedChequeOutstanding'
            WHEN 'pdc_bounced_cheques' IN differing THEN 'BouncedCreditOutstanding'
            WHEN totalEverBounced > 5 THEN '5+BouncesCreditCheque'
            WHEN reattempt_pct > 0.25 THEN '25pctReattempt'
            WHEN totalEverBounced IN (4, 5) THEN 'RelaxedAllowedBounces'
            ELSE 'Unclear' END AS why_reason,
       note_x, note_y, credit_product_x, credit_product_y,
       bounced_check_outstanding_x, bounced_check_outstanding_y, creditActive,
       pdc_bounced_cheques_x, pdc_bounced_cheques_y, reattempt_pct, totalEverBounced
FROM aligned_differences
LEFT JOIN cheque_eligibility_v1 USING (bid)
WHERE takecheck_x IS DISTINCT FROM takeCheque
