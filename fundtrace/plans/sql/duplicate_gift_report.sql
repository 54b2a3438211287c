SELECT Cycle, FECTransID, count(*) AS n_rows,
       count(DISTINCT row_text) AS n_distinct, count(DISTINCT Amount) AS n_amounts
FROM (SELECT *, to_json(i) AS row_text FROM indivs i)
GROUP BY Cycle, FECTransID
HAVING count(*) > 1
