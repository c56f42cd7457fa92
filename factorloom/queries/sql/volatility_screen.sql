-- uses: panel_returns
SELECT kind, symbol, count(ret) AS n_returns, stddev_samp(ret) * sqrt(252) AS volatility,
       kind <> 'stock' OR (volatility < 0.2) IS TRUE AS passes
FROM panel_returns
GROUP BY kind, symbol
