-- uses: cohort_semi_join
SELECT bid, count(*) AS Amount_count, sum(amount)::DECIMAL(28, 2) AS Amount_sum
FROM cohort_semi_join
WHERE date > DATE '2017-10-28' AND amount IS NOT NULL
GROUP BY bid
