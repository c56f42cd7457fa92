-- uses: all_rates
SELECT * FROM all_rates ORDER BY rate_date DESC LIMIT 250
