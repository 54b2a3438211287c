, given AS (
  SELECT Cycle, RecipID AS recipient_id, coalesce(nullif(trim(UltOrg), ''), nullif(trim(Orgname), '')) AS name, Amount AS employees, NULL AS pacs
  FROM indivs WHERE Type IN ({support_types})
  UNION ALL
  SELECT p.Cycle, p.CID, coalesce(nullif(trim(c.Ultorg), ''), nullif(trim(c.PACShort), '')), NULL, p.Amount
  FROM pacs p JOIN cmtes_first c ON c.Cycle = p.Cycle AND c.CmteID = p.PACID
  WHERE p.Type IN ({support_types}) AND (p.Cycle, p.PACID) NOT IN (SELECT (Cycle, CmteID) FROM party_cmtes)
), named AS (
  SELECT g.*, upper(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS organization, coalesce(m.CID, g.recipient_id) AS CID,
         coalesce(employees, 0) + coalesce(pacs, 0) AS amount
  FROM given g LEFT JOIN c2c m ON m.Cycle = g.Cycle AND m.CmteID = g.recipient_id
  WHERE name IS NOT NULL AND starts_with(coalesce(m.CID, g.recipient_id), 'N')
)
SELECT n.Cycle, organization, CAST(coalesce(sum(employees), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(pacs), 0) AS DECIMAL(28,2)), CAST(sum(amount) AS DECIMAL(28,2)),
       CAST(coalesce(sum(amount) FILTER (c.Party = 'D'), 0) AS DECIMAL(28,2)), CAST(coalesce(sum(amount) FILTER (c.Party = 'R'), 0) AS DECIMAL(28,2)), count(DISTINCT n.CID)
FROM named n LEFT JOIN cands_first c ON c.Cycle = n.Cycle AND c.CID = n.CID GROUP BY 1, 2
