-- uses: calls_on_any_day
SELECT * FROM calls_on_any_day WHERE delivery_day BETWEEN DATE '2017-11-27' AND DATE '2017-12-01'
