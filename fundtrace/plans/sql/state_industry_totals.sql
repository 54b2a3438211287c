SELECT Cycle, State, coalesce(upper(RealCode), 'NAN') AS RealCode, count(*) AS n_gifts,
       CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS amount
FROM indivs WHERE Type IN ({support_types})
GROUP BY ALL
