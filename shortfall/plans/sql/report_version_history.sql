WITH versions AS (
    SELECT id, updated_at, struct_pack(din, report_type, status, resolved, tier_3, start_time, end_time) AS state
    FROM typed_versions
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, row_number() OVER in_turn::INT AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_turn AS valid_to, state.*
FROM changes
WINDOW in_turn AS (PARTITION BY id ORDER BY updated_at)
