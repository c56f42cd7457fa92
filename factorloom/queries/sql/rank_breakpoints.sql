-- uses: point_in_time_portfolios
WITH sorted AS (
    SELECT as_of, count(*) AS n, n // 10 AS p,
           list_sort(list(market_cap)) AS caps, list_sort(list(book_to_market)) AS ratios
    FROM point_in_time_portfolios
    GROUP BY as_of
)
SELECT as_of, n AS n_eligible, p AS n_small, n - 9 * p AS n_big, 3 * p AS n_growth,
       n - 7 * p AS n_value, caps[p] AS small_up_to, caps[9 * p + 1] AS big_from,
       ratios[3 * p] AS growth_up_to, ratios[7 * p + 1] AS value_from
FROM sorted
