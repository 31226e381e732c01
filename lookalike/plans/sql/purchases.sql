-- Purchases of the product, of any date.
-- uses: lubricant_lines
SELECT * FROM lubricant_lines WHERE product_sub_category = 'PASSENGER CAR'
