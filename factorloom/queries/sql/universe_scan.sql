SELECT replace(upper(trim(symbol, ' ')), '/', '.') AS symbol,
       min(regexp_replace(sector, '[ -]', '_', 'g')) AS sector,
       count(*) AS n_listings
FROM asset_universe
WHERE trim(symbol, ' ') <> '' AND trim(sector, ' ') <> ''
GROUP BY 1
