, dict527 AS (
  SELECT Cycle, upper(trim(regexp_replace(CmteName, '\s+', ' ', 'g'))) AS name_key,
         count(DISTINCT EIN) AS n, min(EIN) AS ein
  FROM cmtes527 GROUP BY 1, 2),
first527 AS (
  SELECT Cycle, EIN, PrimCode FROM (SELECT *, row_number() OVER () AS _seq FROM cmtes527)
  QUALIFY row_number() OVER (PARTITION BY Cycle, EIN ORDER BY _seq) = 1),
spent AS (
  SELECT e.Cycle, e.Amount, coalesce(e.EIN, CASE WHEN d.n = 1 THEN d.ein END) AS org
  FROM expends527 e LEFT JOIN dict527 d
    ON d.Cycle = e.Cycle AND d.name_key = upper(trim(regexp_replace(e.OrgName, '\s+', ' ', 'g')))
  WHERE e.ExpCode IN ({expend_codes}))
SELECT s.Cycle, f.PrimCode, count(*) AS n_rows, CAST(coalesce(sum(s.Amount), 0) AS DECIMAL(28,2)) AS amount
FROM spent s LEFT JOIN first527 f ON f.Cycle = s.Cycle AND f.EIN = s.org
GROUP BY 1, 2
