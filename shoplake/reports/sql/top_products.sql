-- uses: product_performance
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, name, category, units_sold, revenue
FROM product_performance
QUALIFY place <= 10
