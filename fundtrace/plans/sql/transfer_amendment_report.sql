SELECT Cycle, FECRecNo, count(*) AS n_rows, count(*) FILTER (WHERE Amend = 'A') AS n_amended,
       count(DISTINCT Amount) AS n_amounts
FROM pac_other GROUP BY Cycle, FECRecNo HAVING count(*) > 1
