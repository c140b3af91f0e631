SELECT DISTINCT submitter, week_end, submitted_at, stamp.*, true AS active
FROM (
    SELECT submitter, week_end, submitted_at FROM ${feed_lines} WHERE active
    EXCEPT
    SELECT submitter, week_end, submitted_at FROM submitter_reporting WHERE active
), ${audit_stamp} stamp
WHERE submitter IS NOT NULL AND week_end IS NOT NULL AND submitted_at IS NOT NULL
