WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, week_end) AS basket, material_id
    FROM scan_matched
    WHERE active AND store_id IS NOT NULL AND week_end IS NOT NULL AND material_id IS NOT NULL
),
items AS (
    SELECT *, max(basket) OVER () AS everything, count(*) OVER (PARTITION BY material_id) / everything AS alone
    FROM contents
),
combinations AS (
    SELECT a.material_id AS material_a, b.material_id AS material_b, NULL::BIGINT AS material_c,
           a.everything, a.alone * b.alone AS expected
    FROM items a JOIN items b ON b.basket = a.basket AND b.material_id > a.material_id
    UNION ALL
    SELECT a.material_id, b.material_id, c.material_id, a.everything, a.alone * b.alone * c.alone
    FROM items a
    JOIN items b ON b.basket = a.basket AND b.material_id > a.material_id
    JOIN items c ON c.basket = a.basket AND c.material_id > b.material_id
)
SELECT material_a, material_b, material_c, count(*) AS baskets, count(*) / everything AS support,
       count(*) / everything / expected AS lift
FROM combinations
GROUP BY material_a, material_b, material_c, everything, expected
HAVING count(*) * 100 >= everything
