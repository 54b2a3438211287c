SELECT Cycle, RecipID, count(*) AS n_late, CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS amount
FROM indivs
WHERE regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
  AND CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) > make_date(Cycle, 12, 31)
GROUP BY Cycle, RecipID
