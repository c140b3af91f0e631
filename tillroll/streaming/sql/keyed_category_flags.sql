SELECT * FROM ${store_category_flags} WHERE COLUMNS(*) IS NOT NULL
