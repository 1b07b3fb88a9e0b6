-- uses: business_spine
WITH phones AS (
    SELECT bid, regexp_replace(phonenumber, '[^0-9]', '', 'g') AS phone
    FROM buyers
    JOIN business_spine ON bid = businessid
    WHERE regexp_matches(phonenumber, '[1-9]')
)
SELECT DISTINCT one.bid, other.bid AS neighbour FROM phones one JOIN phones other USING (phone)
