-- uses: aligned_differences
SELECT bid, if(take_credit_x = 'yes', 'yes->no', 'no->yes') AS takeCreditStatus, take_credit_x, take_credit_y,
       CASE WHEN 'note' IN differing THEN 'changeInBL/WL'
            WHEN creditActive IS DISTINCT FROM 'yes' THEN 'Not Activated for Credit'
            WHEN 'credit_product' IN differing THEN 'creditProductChange'
            WHEN 'bounced_check_outstanding' IN differing THEN 'BouncedChequeOutstanding'
            WHEN 'pdc_bounced_cheques' IN differing THEN 'BouncedCreditOutstanding'
            WHEN totalEverBounced > 5 THEN '5+BouncesCreditCheque'
            WHEN reattempt_pct > 0.25 THEN '25pctReattempt'
            ELSE 'Unclear' END AS why_reason,
       note_x, note_y, creditActive, credit_product_x, credit_product_y,
       bounced_check_outstanding_x, bounced_check_outstanding_y,
       pdc_bounced_cheques_x, pdc_bounced_cheques_y, totalEverBounced, reattempt_pct
FROM aligned_differences
WHERE 'take_credit' IN differing
