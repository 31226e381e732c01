-- uses: encoded_rows, profiles
SELECT enterprise_key, features
FROM profiles JOIN encoded_rows ON population = 'buyers' AND row_id = enterprise_key
WHERE be_company_name IS NOT NULL
