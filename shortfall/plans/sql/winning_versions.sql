-- The version of each report that counts, among stored rows and updates.
SELECT * FROM typed_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
