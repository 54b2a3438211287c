SELECT 'cands' AS table_name, 2016 AS Cycle, count(*) FILTER (WHERE Cycle = 2016) AS n_rows FROM cands
UNION ALL SELECT 'cmtes', 2016, count(*) FILTER (WHERE Cycle = 2016) FROM cmtes
UNION ALL SELECT 'pacs', 2016, count(*) FILTER (WHERE Cycle = 2016) FROM pacs
UNION ALL SELECT 'pac_other', 2016, count(*) FILTER (WHERE Cycle = 2016) FROM pac_other
UNION ALL SELECT 'indivs', 2016, count(*) FILTER (WHERE Cycle = 2016) FROM indivs
