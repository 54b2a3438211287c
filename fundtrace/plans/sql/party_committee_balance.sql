SELECT Cycle, committee, coalesce(sum(receipts), 0) AS receipts, coalesce(sum(outflow), 0) AS outflow, coalesce(sum(receipts), 0) - coalesce(sum(outflow), 0) AS net FROM (SELECT Cycle, committee, amount AS receipts, NULL AS outflow FROM party_receipts UNION ALL SELECT Cycle, committee, NULL, amount FROM party_outflows) GROUP BY Cycle, committee
