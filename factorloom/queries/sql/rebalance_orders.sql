-- uses: allocate_accounts, held_positions, stock_details
SELECT account_id, symbol, coalesce(held, 0) AS held_shares, coalesce(shares, 0) AS target_shares,
       if(target_shares > held_shares, 'buy', 'sell') AS side,
       abs(target_shares - held_shares) AS order_shares,
       order_shares * current_price AS order_value
FROM (SELECT account_id, symbol, held, shares
      FROM allocate_accounts FULL JOIN held_positions USING (account_id, symbol))
LEFT JOIN stock_details USING (symbol)
WHERE order_shares > 0 AND account_id IN (SELECT account_id FROM allocate_accounts)
