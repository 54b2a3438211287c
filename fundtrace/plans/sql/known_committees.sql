SELECT DISTINCT r.Cycle, r.recipient_id, m.CID FROM recipient_totals r LEFT JOIN c2c m ON m.Cycle = r.Cycle AND m.CmteID = r.recipient_id WHERE EXISTS (SELECT 1 FROM cmtes x WHERE x.Cycle = r.Cycle AND x.CmteID = r.recipient_id)
