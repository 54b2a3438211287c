, dated AS (
  SELECT Cycle, 'pacs' AS feed, PACID AS donor, CID AS recipient_id, coalesce(upper(RealCode), 'NAN') AS industry, Amount, Date,
         (Cycle, PACID) IN (SELECT (Cycle, CmteID) FROM party_cmtes) AS party FROM pacs WHERE Type IN ({support_types})
  UNION ALL
  SELECT Cycle, 'pac_other', DonorID, RecipID, RealCode, Amount, Date,
         RealCode IN (SELECT Catcode FROM party_codes) OR (Cycle, RecipID) IN (SELECT (Cycle, CmteID) FROM party_cmtes) FROM resolved
  UNION ALL
  SELECT Cycle, 'indivs', ContribID, RecipID, coalesce(upper(RealCode), 'NAN'), Amount, Date,
         (Cycle, RecipID) IN (SELECT (Cycle, CmteID) FROM party_cmtes) FROM indivs WHERE Type IN ({support_types})
), gifts AS (
  SELECT d.Cycle, coalesce(m.CID, d.recipient_id) AS CID, Amount,
         CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS day
  FROM dated d LEFT JOIN c2c m ON m.Cycle = d.Cycle AND m.CmteID = d.recipient_id
  WHERE NOT coalesce(party, false) AND industry IS NOT NULL AND starts_with(coalesce(m.CID, d.recipient_id), 'N')
), placed AS (
  SELECT Cycle, CID, Amount, CASE WHEN year(day) BETWEEN Cycle - 1 AND Cycle THEN CAST(date_trunc('month', day) AS DATE) END AS month FROM gifts
), months AS (
  SELECT Cycle, CID, CAST(make_date(Cycle - 1, 1, 1) + to_months(CAST(n AS INTEGER)) AS DATE) AS month
  FROM (SELECT DISTINCT Cycle, CID FROM placed), range(24) r(n)
), every_month AS (
  SELECT m.Cycle, m.CID, m.month, count(p.CID) AS n_gifts, CAST(coalesce(sum(p.Amount), 0) AS DECIMAL(28,2)) AS amount
  FROM months m LEFT JOIN placed p ON p.Cycle = m.Cycle AND p.CID = m.CID AND p.month = m.month GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY Cycle, CID ORDER BY month) AS DECIMAL(28,2)) FROM every_month
UNION ALL
SELECT Cycle, CID, NULL, count(*), CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)), NULL FROM placed WHERE month IS NULL GROUP BY 1, 2
