-- uses: landed_records
SELECT organization_code, file_class, file_id, json_keys, json_values FROM landed_records
