-- Each ticker's newest gold row.
SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY dt DESC) = 1
