-- uses: contact_versions
SELECT * EXCLUDE (version) FROM contact_versions WHERE version = 'after'
