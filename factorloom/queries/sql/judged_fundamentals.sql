-- Each fundamentals request once, with its status, cleaned ticker and figures.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM fundamentals_payloads
), entries AS (
    SELECT *, json_extract(
        body, '/' || replace(replace(symbol, '~', '~0'), '/', '~1') || '/fundamental') AS entry
    FROM parsed
), figures AS (
    SELECT *, [
        CASE WHEN json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN figure::DOUBLE END
        FOR figure IN json_extract(
            entry, ['$.marketCap', '$.bookValuePerShare', '$.sharesOutstanding'])] AS numbers
    FROM entries
)
SELECT request_id, snapshot_id, symbol, fetched_at,
       replace(upper(trim(symbol, ' ')), '/', '.') AS ticker,
       CASE WHEN payload IS NULL THEN 'no_response'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(entry) = 'OBJECT' THEN 'ok'
            ELSE 'unknown' END AS status,
       numbers[1] AS market_cap,
       numbers[2] AS book_value_per_share,
       numbers[3] AS shares_outstanding,
       numbers[2] * numbers[3] AS equity,
       numbers[2] * numbers[3] / nullif(numbers[1], 0) AS book_to_market
FROM figures
