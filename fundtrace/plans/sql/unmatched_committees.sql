SELECT o.Cycle, o.committee, 'spends_only' AS side, sum(o.amount) AS amount FROM party_outflows o WHERE NOT EXISTS (SELECT 1 FROM receipt_shares s WHERE s.Cycle = o.Cycle AND s.committee = o.committee) GROUP BY 1, 2 UNION ALL SELECT r.Cycle, r.committee, 'receives_only', sum(r.amount) FROM party_receipts r WHERE NOT EXISTS (SELECT 1 FROM party_outflows o WHERE o.Cycle = r.Cycle AND o.committee = r.committee) GROUP BY 1, 2
