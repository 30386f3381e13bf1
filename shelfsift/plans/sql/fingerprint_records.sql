SELECT row_id, match_key, fingerprint FROM imported_keys
