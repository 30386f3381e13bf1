SELECT file_id, fingerprint, site_id FROM state_entries
