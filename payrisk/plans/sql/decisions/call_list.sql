-- uses: call_reason
SELECT * FROM call_reason WHERE callRequired = 'yes'
