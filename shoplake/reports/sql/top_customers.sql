-- uses: customer_360
SELECT row_number() OVER (ORDER BY lifetime_value DESC, customer_id)::INT AS place,
       customer_id, country, total_orders, lifetime_value, churn_label
FROM customer_360
QUALIFY place <= 20
