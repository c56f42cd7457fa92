-- uses: regression_sample
WITH observations (g, y, x1, x2, x3) AS (
    SELECT struct_pack(kind, symbol), ret, mkt_rf, smb, hml
    FROM regression_sample
    WHERE symbol NOT IN ('QQQ', 'ONEQ', 'DIA')
)
SELECT g.kind, g.symbol, * EXCLUDE (g) FROM @least_squares
