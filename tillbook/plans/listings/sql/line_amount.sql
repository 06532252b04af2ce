WITH priced AS (
    SELECT * REPLACE (try_cast(regexp_extract(translate(final_price, '₹,"', ''),
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(16, 2)) AS final_price)
    FROM listings_raw
)
SELECT line_no, final_price::DOUBLE AS final_price,
       ('0x' || left(md5('42:' || line_no), 12))::BIGINT % 5 + 1 AS quantity,
       (priced.final_price * quantity)::DOUBLE AS total_amount
FROM priced
