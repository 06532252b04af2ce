WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
), fitted AS (
    SELECT sub_category, count(*) AS n_lines,
           if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
           if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL)
               AS intercept
    FROM distinct_rows
    WHERE sales > 0 AND discount IS NOT NULL AND profit IS NOT NULL
    GROUP BY sub_category
)
SELECT *, CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
FROM fitted
