-- uses: usable_records, daily_closes
WITH latest AS (SELECT max(trade_date) AS last_day FROM daily_closes),
ticks AS (
    SELECT symbol, timezone('America/New_York', recorded_at::TIMESTAMPTZ) AS moment,
           max(close_price) AS close_price
    FROM usable_records, latest
    WHERE trade_date > last_day - 10
      AND timezone('America/New_York', recorded_at::TIMESTAMPTZ)::DATE = trade_date
    GROUP BY symbol, recorded_at
), placed AS (
    SELECT 1 AS request_no, symbol, time_bucket(INTERVAL 30 MINUTE, moment) AS start, moment,
           close_price
    FROM ticks
    UNION ALL
    SELECT 2, symbol, trade_date - ((trade_date - (last_day - 44)) % 3)::INT, trade_date, close_price
    FROM daily_closes, latest WHERE trade_date > last_day - 45
    UNION ALL
    SELECT 3, symbol, trade_date - ((trade_date - DATE '2020-12-28') % 14)::INT, trade_date,
           close_price
    FROM daily_closes WHERE trade_date BETWEEN DATE '2021-01-01' AND DATE '2021-10-19'
    UNION ALL
    SELECT 4, symbol,
           date_trunc('month', trade_date) - to_months(
               (date_diff('month', (last_day - INTERVAL 1 YEAR)::DATE + 1, trade_date) % 3)::INT),
           trade_date, close_price
    FROM daily_closes, latest WHERE trade_date > last_day - INTERVAL 1 YEAR
)
SELECT request_no, symbol, timezone('America/New_York', start::TIMESTAMP) AS bar_start,
       arg_max(close_price, moment) AS close_price, count(*) AS n_prices
FROM placed
GROUP BY ALL
