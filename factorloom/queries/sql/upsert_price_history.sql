-- uses: daily_closes, price_ingest
SELECT symbol, trade_date, coalesce(f.close_price, s.close_price) AS close_price,
       CASE WHEN s.close_price IS NULL THEN 'inserted'
            WHEN f.close_price IS NULL THEN 'kept'
            WHEN f.close_price = s.close_price THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       CASE WHEN outcome = 'updated' THEN s.close_price END AS previous_close
FROM daily_closes AS s FULL JOIN price_ingest AS f USING (symbol, trade_date)
