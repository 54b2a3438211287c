, dict527 AS (
  SELECT Cycle, upper(trim(regexp_replace(CmteName, '\s+', ' ', 'g'))) AS name_key,
         count(DISTINCT EIN) AS n, min(EIN) AS ein
  FROM cmtes527 GROUP BY 1, 2)
SELECT e.ExpID, e.Cycle, e.OrgName, upper(trim(regexp_replace(e.OrgName, '\s+', ' ', 'g'))) AS name_key,
       CASE WHEN d.n = 1 THEN 'unique' WHEN d.n > 1 THEN 'ambiguous' ELSE 'none' END AS status,
       CASE WHEN d.n = 1 THEN d.ein END AS matched_EIN
FROM expends527 e LEFT JOIN dict527 d
  ON d.Cycle = e.Cycle AND d.name_key = upper(trim(regexp_replace(e.OrgName, '\s+', ' ', 'g')))
