SELECT period_code AS quarter_code, start_at, end_at
FROM ${typed_periods}
WHERE active AND period_type = 'QTR' AND period_code IS NOT NULL
