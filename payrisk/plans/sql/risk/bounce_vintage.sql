-- uses: first_cheque_bounced, first_bounces
SELECT cohort_month, age_months, count(*) AS shops,
       count(*) FILTER (first_bounce < cohort_month + to_months(age_months + 1)) AS bounced_shops,
       bounced_shops / shops AS bounced_share
FROM (SELECT bid, date_trunc('month', firstChequeDate)::DATE AS cohort_month,
             unnest(generate_series(0, date_diff('month', firstChequeDate, DATE '2017-11-01')))::INT AS age_months
      FROM first_cheque_bounced)
LEFT JOIN first_bounces USING (bid)
GROUP BY cohort_month, age_months
