SELECT Cycle, RecipID, CAST(rnk AS INTEGER) AS rank, ContribID, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY Cycle, RecipID ORDER BY amount DESC NULLS LAST, ContribID) AS rnk
  FROM (SELECT Cycle, RecipID, ContribID, CAST(sum(Amount) AS DECIMAL(28,2)) AS amount
        FROM indivs
        WHERE Type IN ({support_types}) AND starts_with(RecipID, 'N') AND ContribID <> ''
        GROUP BY Cycle, RecipID, ContribID))
WHERE rnk <= 3
