SELECT * FROM stock_balance_records
