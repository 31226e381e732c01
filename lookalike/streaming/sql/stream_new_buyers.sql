-- uses: cohort_lines, memberships, profiles, market
SELECT enterprise_key, count(*) AS line_count, min(invoice_date_key) AS first_date_key,
    first(customer_key ORDER BY invoice_date_key, customer_key) AS first_customer_key, be_company_name
FROM cohort_lines
JOIN memberships USING (customer_key)
ANTI JOIN profiles USING (enterprise_key)
LEFT JOIN market USING (enterprise_key)
GROUP BY enterprise_key, be_company_name
