-- The region of each two-digit postal sector.
SELECT lpad(n::VARCHAR, 2, '0') AS sector,
       CASE
           WHEN n BETWEEN 1 AND 37 THEN 'Central'
           WHEN n BETWEEN 38 AND 52 THEN 'East'
           WHEN n BETWEEN 53 AND 57 OR n BETWEEN 79 AND 82 THEN 'Northeast'
           WHEN n BETWEEN 58 AND 71 THEN 'West'
           WHEN n IN (72, 73, 75, 76, 77, 78) THEN 'North'
           ELSE 'Unknown'
       END AS region
FROM range(100) AS sectors(n)
