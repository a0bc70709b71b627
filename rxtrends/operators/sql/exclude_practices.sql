SELECT * FROM epd_raw WHERE practice_code NOT LIKE '%998'
