-- The periods whose type is active, with that type's code.
SELECT p.*, t.code AS period_type
FROM fiscal_calendar p
JOIN type_code t ON t.type_id = p.period_type_id AND t.kind = 'period' AND t.active
