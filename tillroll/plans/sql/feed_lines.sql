-- The lines of both feeds, with the Saturday on or after the day on which their week ends.
SELECT *, week_end::DATE + (6 - dayofweek(week_end))::INTEGER AS week_date
FROM (
    SELECT 'scan_matched' AS feed, * FROM scan_matched
    UNION ALL
    SELECT 'scan_unmatched', * FROM scan_unmatched
)
