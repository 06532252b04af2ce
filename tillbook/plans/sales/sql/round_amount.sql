SELECT row_id, round(sales, 2)::DOUBLE AS sales, round(profit, 2)::DOUBLE AS profit FROM sales_raw
