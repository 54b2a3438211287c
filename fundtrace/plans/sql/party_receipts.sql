SELECT * FROM party_receipts
