WITH filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no))::VARCHAR, 'Not Available')
    FROM listings_raw
), repaired AS (
    SELECT * REPLACE (coalesce(try_cast(regexp_extract(rating,
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 0) AS rating)
    FROM filled
), listings AS (
    SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM repaired GROUP BY ALL
), priced AS (
    SELECT * REPLACE (try_cast(regexp_extract(translate(final_price, '₹,"', ''),
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(16, 2)) AS final_price)
    FROM listings
)
SELECT * REPLACE (final_price::DOUBLE AS final_price),
       ('0x' || left(md5('42:' || line_no), 12))::BIGINT % 5 + 1 AS quantity,
       (priced.final_price * quantity)::DOUBLE AS total_amount
FROM priced
