SELECT * FROM receipt_shares
