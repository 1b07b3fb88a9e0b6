-- uses: aligned_differences
SELECT bid, maxcheckamountaccepted_today_x, maxcheckamountaccepted_today_y
FROM aligned_differences
WHERE 'maxcheckamountaccepted_today' IN differing
