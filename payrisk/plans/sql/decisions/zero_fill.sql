-- uses: credit_profile
SELECT coalesce(COLUMNS(*), '0') FROM credit_profile
