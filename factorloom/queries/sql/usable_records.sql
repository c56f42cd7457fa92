SELECT * FROM stock_prices WHERE isfinite(close_price) AND close_price > 0
