SELECT rate_date, if(isfinite(rate_52wk) AND rate_52wk > -1, rate_52wk, NULL) AS annual_rate,
       pow(1 + annual_rate, 1 / 360) - 1 AS rf,
       pow(1 + annual_rate / 100, 1 / 360) - 1 AS rf_from_percent
FROM bill_rates
