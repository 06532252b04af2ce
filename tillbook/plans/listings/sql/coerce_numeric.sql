SELECT line_no, rating AS rating_text,
       coalesce(try_cast(regexp_extract(rating,
           '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 0) AS rating
FROM listings_raw
