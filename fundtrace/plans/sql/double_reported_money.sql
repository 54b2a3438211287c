, reported AS (
  SELECT Cycle, PACID AS donor_id, CID AS recipient, Amount AS a, NULL AS b, NULL AS c FROM pacs WHERE Type IN ({support_types})
  UNION ALL SELECT Cycle, DonorID, RecipID, NULL, Amount, NULL FROM resolved WHERE filer_is_donor
  UNION ALL SELECT Cycle, DonorID, RecipID, NULL, NULL, Amount FROM resolved WHERE NOT filer_is_donor
), sums AS (
  SELECT r.Cycle, donor_id, coalesce(m.CID, recipient) AS recipient_id, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b, coalesce(sum(c), 0) AS c
  FROM reported r LEFT JOIN c2c m ON m.Cycle = r.Cycle AND m.CmteID = r.recipient WHERE donor_id IS NOT NULL AND recipient IS NOT NULL GROUP BY 1, 2, 3
)
SELECT Cycle, donor_id, recipient_id, CAST(a AS DECIMAL(28,2)), CAST(b AS DECIMAL(28,2)), CAST(c AS DECIMAL(28,2)),
       CAST(greatest(a, 0) + greatest(b, 0) + greatest(c, 0) - greatest(a, b, c) AS DECIMAL(28,2))
FROM sums WHERE CAST(a > 0 AS INTEGER) + CAST(b > 0 AS INTEGER) + CAST(c > 0 AS INTEGER) >= 2
