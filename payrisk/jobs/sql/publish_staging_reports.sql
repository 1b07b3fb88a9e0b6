-- uses: audit_dump
SELECT DATE '2017-11-28' AS as_of, * FROM audit_dump
