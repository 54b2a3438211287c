SELECT * FROM party_outflows
