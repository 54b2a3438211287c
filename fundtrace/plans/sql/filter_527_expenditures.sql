SELECT * FROM expends527 WHERE ExpCode IN ({expend_codes})
