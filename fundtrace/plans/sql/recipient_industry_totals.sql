SELECT * FROM recipient_totals
