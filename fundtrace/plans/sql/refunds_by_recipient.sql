SELECT Cycle, RecipID, count(*) AS n_refunds, CAST(sum(Amount) AS DECIMAL(28,2)) AS amount
FROM indivs WHERE Amount < 0 AND RecipID IS NOT NULL
GROUP BY Cycle, RecipID
