-- uses: business_exclusions
SELECT bid FROM business_exclusions
