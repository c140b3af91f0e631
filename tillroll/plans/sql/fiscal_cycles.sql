SELECT period_code AS cycle_code, start_at, end_at
FROM ${typed_periods}
WHERE active AND period_type = 'MM' AND period_code IS NOT NULL
