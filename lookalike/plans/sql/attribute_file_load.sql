-- uses: judged_attribute_lines
SELECT * EXCLUDE (row_ord) FROM judged_attribute_lines
