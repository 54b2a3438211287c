SELECT Cycle, CID, coalesce(upper(RealCode), 'NAN') AS RealCode, count(*) AS n_rows,
       CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS amount
FROM pacs WHERE Type IN ({oppose_types}) AND CID IS NOT NULL
GROUP BY ALL
