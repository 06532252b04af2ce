SELECT line_no, final_price AS price_text,
       try_cast(regexp_extract(translate(final_price, '₹,"', ''),
           '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(16, 2))::DOUBLE AS final_price
FROM listings_raw
