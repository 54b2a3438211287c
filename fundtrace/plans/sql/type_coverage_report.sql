SELECT feed, Cycle, Type, count(*) AS n_rows, CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS amount,
       coalesce(Type IN ({support_types}), false) AS in_support,
       coalesce(Type IN ({oppose_types}), false) AS in_oppose,
       coalesce(Type IN ({loan_types}), false) AS in_loans,
       coalesce(Type IN ({comparison_types}), false) AS in_comparison
FROM (SELECT 'pacs' AS feed, Cycle, Type, Amount FROM pacs
      UNION ALL SELECT 'pac_other', Cycle, Type, Amount FROM pac_other
      UNION ALL SELECT 'indivs', Cycle, Type, Amount FROM indivs)
GROUP BY feed, Cycle, Type
