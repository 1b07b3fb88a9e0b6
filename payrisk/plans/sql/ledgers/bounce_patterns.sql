-- The standard bounce reasons in order of priority, with their patterns and whose fault they are.
SELECT *
FROM (VALUES (1, 'Insufficient Funds', '[Ii]nsufficient', 1),
             (2, 'Connectivity', 'onnectivity', 0),
             (3, 'Other Reasons', '[Oo]thers', 0),
             (4, 'Signature Mismatch', '[Ss]ignature', 1),
             (5, 'Exceeds Arrangement', '(?i)exceed', 1),
             (6, 'Words_Figures Differ', 'mount|[Ww]ords|[Dd]iffer', 0),
             (7, 'Wrong Date', '[Dd]ate', 0),
             (8, 'Customer Blocked', '[Bb]lock', 1),
             (9, 'Drawer Issue', '[Dd]raw', 1)) reasons(priority, standard_label, pattern, fault)
