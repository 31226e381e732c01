-- uses: contact_versions
SELECT * EXCLUDE (last_change_seq, version) FROM contact_versions WHERE version = 'before'
