WITH texts AS (
    SELECT date_text, count(*) AS cells, trim(date_text, ' ') AS bare,
           regexp_split_to_array(bare, '[-/ :]') AS parts, try_cast(parts AS INT[]) AS n
    FROM (SELECT cheque_date AS date_text FROM cheque_ledger
          UNION ALL SELECT cheque_collected_date FROM credit_ledger)
    WHERE date_text IS NOT NULL
    GROUP BY date_text
), fields AS (
    SELECT date_text, cells,
           CASE WHEN bare SIMILAR TO '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?'
                 AND coalesce(n[4] < 24 AND n[5] < 60 AND n[6] < 60, true) THEN n[1:3]
                WHEN bare SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN [n[3], n[1], n[2]]
                WHEN bare SIMILAR TO '\d\d?-[A-Za-z]{3}-(\d{4}|\d\d)'
                THEN [n[3] + if(length(parts[3]) = 2, 2000, 0),
                      list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '),
                                    lower(parts[2])),
                      n[1]] END AS usual,
           CASE WHEN bare SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN [n[3], n[2], n[1]] END AS swapped
    FROM texts
), readings AS (
    SELECT date_text, cells,
           try(make_date(nullif(usual[1], 0), usual[2], usual[3])) AS usual_day,
           try(make_date(nullif(swapped[1], 0), swapped[2], swapped[3])) AS swapped_day
    FROM fields
)
SELECT date_text, cells, coalesce(usual_day, swapped_day) AS parsed_date,
       coalesce(usual_day <> swapped_day, false) AS ambiguous
FROM readings
