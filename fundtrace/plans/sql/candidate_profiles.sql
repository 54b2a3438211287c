, direct_by_feed AS (
  SELECT l.Cycle, coalesce(m.CID, l.recipient_id) AS CID,
         sum(amount) FILTER (feed = 'indivs') AS individuals, sum(amount) FILTER (feed = 'pacs') AS pacs, sum(amount) FILTER (feed = 'pac_other') AS transfers
  FROM ledger l LEFT JOIN c2c m ON m.Cycle = l.Cycle AND m.CmteID = l.recipient_id
  WHERE NOT is_party_outflow AND NOT is_party_receipt AND recipient_id IS NOT NULL AND industry IS NOT NULL
  GROUP BY 1, 2
), via AS (
  SELECT a.Cycle, coalesce(m.CID, a.recipient_id) AS CID, sum(a.amount) AS amount
  FROM attributed a LEFT JOIN c2c m ON m.Cycle = a.Cycle AND m.CmteID = a.recipient_id GROUP BY 1, 2
), against AS (
  SELECT Cycle, CID, sum(Amount) AS amount FROM pacs WHERE Type IN ({oppose_types}) GROUP BY 1, 2
), total AS (
  SELECT Cycle, CID, sum(amount) AS total, arg_min(industry, (-amount, industry)) AS top_industry FROM candidate_totals GROUP BY 1, 2
)
SELECT t.Cycle, t.CID, c.FirstLastP, c.Party, c.DistIDRunFor, t.total,
       CAST(coalesce(d.individuals, 0) AS DECIMAL(28,2)), CAST(coalesce(d.pacs, 0) AS DECIMAL(28,2)), CAST(coalesce(d.transfers, 0) AS DECIMAL(28,2)),
       coalesce(v.amount, 0.0), CAST(coalesce(a.amount, 0) AS DECIMAL(28,2)), t.top_industry
FROM total t LEFT JOIN cands_first c USING (Cycle, CID) LEFT JOIN direct_by_feed d USING (Cycle, CID)
LEFT JOIN via v USING (Cycle, CID) LEFT JOIN against a USING (Cycle, CID)
