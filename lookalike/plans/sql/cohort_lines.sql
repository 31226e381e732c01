-- Last year's purchases.
-- uses: purchases
SELECT * FROM purchases WHERE invoice_date_key >= 20180331
