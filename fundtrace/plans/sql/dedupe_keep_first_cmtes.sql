SELECT * FROM cmtes_first
