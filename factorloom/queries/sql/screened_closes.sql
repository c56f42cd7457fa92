-- uses: daily_closes, missing_data_screen
SELECT * FROM daily_closes WHERE symbol IN (SELECT symbol FROM missing_data_screen WHERE kept)
