-- The lowest score of each level.
SELECT * FROM (VALUES (80, 'CRITICAL'), (60, 'HIGH'), (40, 'MEDIUM'), (20, 'LOW'), (0, 'INFO'))
    AS levels(lowest, severity)
