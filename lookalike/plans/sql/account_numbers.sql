-- The extract of the customer dimension that linking needs.
SELECT customer_key, source_system, source_system_id, customer_name, customer_phone
FROM dim_customer
