-- uses: business_exclusions, daily_limits
SELECT bid, businesstype, businesssubtype, deliver,
       currOutsValue + currBouncedValue AS in_cheques, currCreditOutsValue AS in_credit
FROM business_exclusions
JOIN daily_limits USING (bid)
