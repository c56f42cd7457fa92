-- uses: run_fundamentals, run_prices
WITH prices AS (
    SELECT * FROM run_prices QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY sector)
), ratios AS (
    SELECT symbol, book_to_market FROM run_fundamentals
    QUALIFY snapshot_id = max(snapshot_id) OVER ()
)
SELECT symbol, sector, snapshot_id, count(*) AS n_closes, max(trade_date) AS last_date,
       arg_max(close_price, trade_date) AS last_close, book_to_market
FROM prices LEFT JOIN ratios USING (symbol)
WHERE close_price IS NOT NULL
GROUP BY ALL
