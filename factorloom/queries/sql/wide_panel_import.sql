WITH split AS (
    SELECT *, string_split(line_text, ',') AS fields FROM wide_price_lines
), headers AS (
    SELECT file_id, upper(unnest(fields)) AS title, generate_subscripts(fields, 1) AS place
    FROM split
    WHERE line_no = 0
), cells AS (
    SELECT file_id, line_no, place, sector,
           CASE WHEN title IN ('_ALL_', '_ASC_', '_ELSE_', '_FOR_', '_ON_')
                THEN trim(title, '_') ELSE title END AS symbol,
           try_cast(fields[1] AS DATE) AS trade_date,
           CASE WHEN regexp_full_match(fields[place], '[-+.eE0-9]+')
                THEN try_cast(fields[place] AS DOUBLE) END AS cell
    FROM split JOIN headers USING (file_id)
    WHERE line_no <> 0 AND place > 1 AND regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}')
)
SELECT sector, symbol, trade_date,
       CASE WHEN isfinite(cell) AND cell > 0 THEN cell END AS close_price
FROM cells
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sector, symbol, trade_date ORDER BY file_id DESC, line_no DESC, place DESC) = 1
