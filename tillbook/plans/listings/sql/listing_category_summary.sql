WITH filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no))::VARCHAR, 'Not Available')
    FROM listings_raw
), repaired AS (
    SELECT * REPLACE (coalesce(try_cast(regexp_extract(rating,
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 0) AS rating)
    FROM filled
), listings AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM repaired
), priced AS (
    SELECT * REPLACE (try_cast(regexp_extract(translate(final_price, '₹,"', ''),
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DECIMAL(16, 2)) AS final_price)
    FROM listings
)
SELECT category, count(*) AS n_listings, count(final_price) AS n_priced,
       count(*) FILTER (rating > 4) AS n_top_rated, avg(final_price) AS avg_price,
       min(final_price)::DOUBLE AS cheapest, max(final_price)::DOUBLE AS most_expensive
FROM priced
GROUP BY ALL
