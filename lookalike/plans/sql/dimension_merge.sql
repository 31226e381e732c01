SELECT *, NULL::BIGINT AS last_change_seq FROM dim_customer ANTI JOIN customer_updates USING (customer_key)
UNION ALL
SELECT * EXCLUDE (change_seq, change_type, changed_at), change_seq
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY change_seq DESC) = 1 AND change_type <> 'D'
