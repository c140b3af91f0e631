SELECT *, count(*) OVER (PARTITION BY submitter, week_end, submitted_at, active) AS copies
FROM submitter_reporting
QUALIFY row_number() OVER (
    PARTITION BY submitter, week_end, submitted_at, active
    ORDER BY created_at NULLS LAST, updated_at NULLS LAST, created_by NULLS LAST, updated_by NULLS LAST) = 1
