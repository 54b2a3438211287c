SELECT * REPLACE (coalesce(upper(RealCode), 'NAN') AS RealCode) FROM pacs WHERE Type IN ({support_types})
