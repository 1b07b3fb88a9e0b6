-- uses: grandfather_max
SELECT bid, grandpaMax,
       (grandpaMax::DECIMAL(28, 2) - grandpaMax % 1000 + if(grandpaMax % 1000 > 0, 1000, 0))::DECIMAL(28, 2)
           AS rounded_max
FROM grandfather_max
