-- uses: held_positions, panel_returns, daily_closes
WITH returns AS (SELECT * FROM panel_returns WHERE kind = 'stock'),
dates AS (SELECT trade_date FROM returns GROUP BY trade_date HAVING count(ret) = count(*)),
prices AS (
    SELECT symbol, arg_max(close_price, trade_date) AS price FROM daily_closes
    WHERE symbol IN (SELECT symbol FROM returns) GROUP BY symbol
), holdings AS (
    SELECT account_id, symbol, held * price AS worth
    FROM held_positions LEFT JOIN prices USING (symbol)
), worst AS (
    SELECT account_id, -sum(worth * ret) AS loss
    FROM holdings JOIN returns USING (symbol) JOIN dates USING (trade_date)
    GROUP BY account_id, trade_date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY account_id) / 20)
), accounts AS (
    SELECT account_id, sum(worth) AS market_value, count(*) - count(worth) AS n_uncovered
    FROM holdings GROUP BY account_id HAVING count(worth) > 0
)
SELECT account_id, market_value, n_uncovered, min(loss) AS value_at_risk,
       avg(loss) AS expected_shortfall, max(loss) AS worst_loss
FROM accounts LEFT JOIN worst USING (account_id)
GROUP BY ALL
