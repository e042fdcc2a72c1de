-- The version of each report that counts, among the updates alone.
SELECT * FROM typed_versions WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
