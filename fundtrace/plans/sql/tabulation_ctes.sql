-- Shared steps of the candidate-by-industry tabulation, as DuckDB CTEs over the
-- source tables. {support_types} is the support type list; {do_not_aggregate}
-- the codes left out of sanity totals. Row order is the scan order of each table.
party_codes AS (
  SELECT DISTINCT Catcode FROM catcodes WHERE starts_with(Catcode, 'Z5')
),
party_cmtes AS (
  SELECT DISTINCT Cycle, CmteID FROM cmtes WHERE PrimCode IN (SELECT Catcode FROM party_codes)
),
cands_seq AS (SELECT *, row_number() OVER () AS _seq FROM cands),
cands_first AS (
  SELECT * EXCLUDE (_seq) FROM cands_seq
  QUALIFY row_number() OVER (PARTITION BY Cycle, CID ORDER BY _seq) = 1
),
cmtes_seq AS (SELECT *, row_number() OVER () AS _seq FROM cmtes),
cmtes_first AS (
  SELECT * EXCLUDE (_seq) FROM cmtes_seq
  QUALIFY row_number() OVER (PARTITION BY Cycle, CmteID ORDER BY _seq) = 1
),
classified_all AS (
  SELECT t.*,
         CASE WHEN t.Filerid IS NULL OR t.RecipID IS NULL OR t.Otherid IS NULL THEN 1
              WHEN t.RecipID = t.Filerid THEN 2
              WHEN t.RecipID = t.Otherid THEN 3
              WHEN c.FECCandID = t.Otherid THEN 4
              WHEN o.RecipID = t.RecipID THEN 5
              WHEN f.RecipID = t.RecipID THEN 6
              ELSE 7 END AS rule
  FROM pac_other t
  LEFT JOIN cands_first c ON c.Cycle = t.Cycle AND c.CID = t.RecipID
  LEFT JOIN cmtes_first o ON o.Cycle = t.Cycle AND o.CmteID = t.Otherid
  LEFT JOIN cmtes_first f ON f.Cycle = t.Cycle AND f.CmteID = t.Filerid
),
classified AS (SELECT * FROM classified_all WHERE Type IN ({support_types})),
resolved AS (
  SELECT * EXCLUDE (rule),
         rule IN (3, 4, 5) AS filer_is_donor,
         CASE WHEN rule IN (3, 4, 5) THEN Filerid ELSE Otherid END AS DonorID
  FROM classified WHERE rule NOT IN (1, 7)
),
ledger AS (
  SELECT p.Cycle, 'pacs' AS feed, p.PACID AS donor_id, p.CID AS recipient_id,
         coalesce(upper(p.RealCode), 'NAN') AS industry, p.Amount AS amount,
         pc.CmteID IS NOT NULL AS is_party_outflow, false AS is_party_receipt
  FROM pacs p LEFT JOIN party_cmtes pc ON pc.Cycle = p.Cycle AND pc.CmteID = p.PACID
  WHERE p.Type IN ({support_types})
  UNION ALL
  SELECT r.Cycle, 'pac_other', r.DonorID, r.RecipID, r.RealCode, r.Amount,
         coalesce(r.RealCode IN (SELECT Catcode FROM party_codes), false),
         pc.CmteID IS NOT NULL
  FROM resolved r LEFT JOIN party_cmtes pc ON pc.Cycle = r.Cycle AND pc.CmteID = r.RecipID
  UNION ALL
  SELECT i.Cycle, 'indivs', i.ContribID, i.RecipID, coalesce(upper(i.RealCode), 'NAN'), i.Amount,
         false, pc.CmteID IS NOT NULL
  FROM indivs i LEFT JOIN party_cmtes pc ON pc.Cycle = i.Cycle AND pc.CmteID = i.RecipID
  WHERE i.Type IN ({support_types})
),
direct_totals AS (
  SELECT Cycle, recipient_id, industry, coalesce(sum(amount), 0) AS amount FROM ledger
  WHERE NOT is_party_outflow AND NOT is_party_receipt AND recipient_id IS NOT NULL AND industry IS NOT NULL
  GROUP BY Cycle, recipient_id, industry
),
party_outflows AS (
  SELECT Cycle, donor_id AS committee, recipient_id, coalesce(sum(amount), 0) AS amount FROM ledger
  WHERE is_party_outflow AND donor_id IS NOT NULL AND recipient_id IS NOT NULL
  GROUP BY Cycle, donor_id, recipient_id
),
party_receipts AS (
  SELECT Cycle, recipient_id AS committee, industry, coalesce(sum(amount), 0) AS amount FROM ledger
  WHERE is_party_receipt AND industry IS NOT NULL
  GROUP BY Cycle, recipient_id, industry
),
receipt_totals AS (
  SELECT Cycle, committee, sum(amount) AS total FROM party_receipts GROUP BY Cycle, committee
),
receipt_shares AS (
  SELECT r.Cycle, r.committee, r.industry, r.amount, CAST(r.amount AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
  FROM party_receipts r JOIN receipt_totals t ON t.Cycle = r.Cycle AND t.committee = r.committee
  WHERE t.total <> 0
),
attributed AS (
  SELECT o.Cycle, o.recipient_id, s.industry, sum(CAST(o.amount AS DOUBLE) * s.share) AS amount
  FROM party_outflows o JOIN receipt_shares s ON s.Cycle = o.Cycle AND s.committee = o.committee
  GROUP BY o.Cycle, o.recipient_id, s.industry
),
recipient_totals AS (
  SELECT coalesce(d.Cycle, a.Cycle) AS Cycle, coalesce(d.recipient_id, a.recipient_id) AS recipient_id,
         coalesce(d.industry, a.industry) AS industry,
         coalesce(CAST(d.amount AS DOUBLE), 0) + coalesce(a.amount, 0) AS amount
  FROM direct_totals d FULL OUTER JOIN attributed a
    ON a.Cycle = d.Cycle AND a.recipient_id = d.recipient_id AND a.industry = d.industry
),
c2c AS (
  SELECT Cycle, CmteID, RecipID AS CID FROM cmtes_first WHERE starts_with(RecipID, 'N')
),
candidate_totals AS (
  SELECT r.Cycle, coalesce(m.CID, r.recipient_id) AS CID, r.industry, sum(r.amount) AS amount
  FROM recipient_totals r LEFT JOIN c2c m ON m.Cycle = r.Cycle AND m.CmteID = r.recipient_id
  WHERE starts_with(coalesce(m.CID, r.recipient_id), 'N')
  GROUP BY 1, 2, 3
)
