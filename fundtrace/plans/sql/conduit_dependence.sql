, gifts AS (
  SELECT i.*, coalesce(m.CID, i.RecipID) AS CID FROM indivs i LEFT JOIN c2c m ON m.Cycle = i.Cycle AND m.CmteID = i.RecipID
  WHERE i.Type IN ({support_types}) AND starts_with(coalesce(m.CID, i.RecipID), 'N')
), everything AS (SELECT Cycle, CID, sum(Amount) AS total FROM gifts GROUP BY 1, 2)
SELECT g.Cycle, g.CID, g.OtherID, any_value(c.PACShort), count(*), count(DISTINCT nullif(g.ContribID, '')),
       CAST(coalesce(sum(g.Amount), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(g.Amount), 0) AS DOUBLE) / nullif(CAST(any_value(e.total) AS DOUBLE), 0)
FROM gifts g JOIN everything e ON e.Cycle = g.Cycle AND e.CID = g.CID LEFT JOIN cmtes_first c ON c.Cycle = g.Cycle AND c.CmteID = g.OtherID
WHERE g.Type = '15E' AND g.OtherID <> '' GROUP BY 1, 2, 3
