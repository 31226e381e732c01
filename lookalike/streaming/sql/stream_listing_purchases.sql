-- uses: purchases
SELECT row_ord AS prospect_row, enterprise_key, customer_key, invoice_no, line_no,
    (invoice_day - listed_at::DATE)::INT AS days_after, revenue
FROM prospects JOIN purchases USING (customer_key)
WHERE days_after BETWEEN 1 AND 90
