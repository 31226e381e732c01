SELECT * FROM dim_customer WHERE customer_key IN (SELECT customer_key FROM prospects WHERE customer_group = 'AF')
