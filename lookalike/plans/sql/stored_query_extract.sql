-- uses: account_numbers
SELECT * FROM account_numbers
