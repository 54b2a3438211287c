, running AS (
  SELECT Cycle, DistIDRunFor AS district, CID FROM cands_first WHERE DistIDRunFor IS NOT NULL AND CycleCand = 'Y'
), money AS (SELECT * FROM running JOIN candidate_totals USING (Cycle, CID)),
per_candidate AS (
  SELECT r.*, coalesce((SELECT sum(amount) FROM money m WHERE m.Cycle = r.Cycle AND m.CID = r.CID), 0) AS total,
         coalesce((SELECT sum(amount) FROM money m WHERE m.Cycle = r.Cycle AND m.CID = r.CID AND amount > 0 AND industry <> 'NAN'
                   AND EXISTS (SELECT 1 FROM money o WHERE o.Cycle = m.Cycle AND o.district = m.district AND o.industry = m.industry AND o.CID <> m.CID AND o.amount > 0)), 0) AS both_sides
  FROM running r
)
SELECT Cycle, district, CID, count(*) OVER race, total, total / nullif(sum(total) OVER race, 0),
       CAST(row_number() OVER (PARTITION BY Cycle, district ORDER BY total DESC, CID) AS INTEGER), both_sides
FROM per_candidate WINDOW race AS (PARTITION BY Cycle, district)
