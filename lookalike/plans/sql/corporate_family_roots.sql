-- uses: profiles
WITH RECURSIVE businesses AS (
    SELECT be_abi_number, first(be_parent_number ORDER BY row_ord) AS parent
    FROM firmographics
    WHERE be_abi_number IS NOT NULL
    GROUP BY be_abi_number
), placed(be_abi_number, root_number, depth) AS (
    SELECT be_abi_number, be_abi_number, 0
    FROM businesses
    WHERE parent IS NULL OR parent = be_abi_number OR parent NOT IN (SELECT be_abi_number FROM businesses)
    UNION ALL
    SELECT b.be_abi_number, root_number, depth + 1
    FROM placed p JOIN businesses b ON b.parent = p.be_abi_number AND b.parent <> b.be_abi_number
), families AS (
    SELECT root_number, count(DISTINCT be_abi_number) AS family_size, count(buyer_row) AS family_buyers
    FROM placed LEFT JOIN profiles USING (be_abi_number)
    GROUP BY ALL
)
SELECT be_abi_number, root_number, depth, family_size, family_buyers
FROM businesses LEFT JOIN placed USING (be_abi_number) LEFT JOIN families USING (root_number)
