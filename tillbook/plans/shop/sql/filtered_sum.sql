SELECT (sum(total_amount) FILTER (status = 'Delivered'))::DOUBLE AS revenue FROM shop_orders
