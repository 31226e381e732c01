-- uses: encoder_fit, numeric_rules, attribute_values
WITH missing_features AS (
    SELECT row_id, list(column_name ORDER BY position) AS features
    FROM attribute_values JOIN encoder_fit USING (column_name)
    WHERE population = 'prospects' AND level IS NULL AND value IS NULL
    GROUP BY ALL
), missing AS (
    SELECT row_ord, customer_group, coalesce(features, []) AS features,
        list_where(['enterprise_key', 'customer_key'], [enterprise_key IS NULL, customer_key IS NULL]) AS keys,
        list_where(
            ['lubes_combined', 'af_yr16', 'gain_yr16', 'oil_yr16', 'pe_yr16', 'af_yr17', 'gain_yr17', 'oil_yr17',
                'pe_yr17', 'af_yr18', 'gain_yr18', 'oil_yr18', 'pe_yr18', 'total_rev'],
            list_transform([*COLUMNS('^(lubes_combined|.*_yr1.|total_rev)$')], lambda x: isfinite(x) IS NOT TRUE)
        ) AS history
    FROM prospects LEFT JOIN missing_features ON row_id = row_ord::VARCHAR
)
SELECT row_ord,
    CASE
        WHEN customer_group IS DISTINCT FROM 'AF' THEN 'other_group'
        WHEN keys <> [] THEN 'missing_key'
        WHEN features <> [] THEN 'missing_feature'
        WHEN history <> [] THEN 'missing_history'
    END AS reason,
    coalesce(array_to_string(keys || features || history, ','), '') AS missing_columns
FROM missing
WHERE reason IS NOT NULL
