-- uses: contact_cleanup
WITH RECURSIVE joined AS (
    SELECT a.customer_key AS near, b.customer_key AS far
    FROM contact_cleanup a JOIN contact_cleanup b USING (customer_phone)
    WHERE length(regexp_replace(customer_phone, '[^0-9]', '', 'g')) >= 10
    UNION
    SELECT a.customer_key, b.customer_key
    FROM contact_cleanup a JOIN contact_cleanup b USING (mailing_address, zip_code)
    WHERE 'Not Available' NOT IN (mailing_address, zip_code)
        AND '' NOT IN (trim(mailing_address, ' '), trim(zip_code, ' '))
), reached(customer_key, other) AS (
    SELECT customer_key, customer_key FROM contact_cleanup
    UNION
    SELECT customer_key, far FROM reached JOIN joined ON near = other
)
SELECT customer_key, min(other) AS group_key, count(*) AS group_size, customer_key = group_key AS is_primary
FROM reached
GROUP BY customer_key
