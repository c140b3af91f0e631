-- The audit columns of a row that a load has just written.
SELECT TIMESTAMP '2024-05-15 12:00:00' AS created_at, 'etl' AS created_by,
       TIMESTAMP '2024-05-15 12:00:00' AS updated_at, 'etl' AS updated_by
