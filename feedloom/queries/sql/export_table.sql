SELECT * FROM cashin_records
