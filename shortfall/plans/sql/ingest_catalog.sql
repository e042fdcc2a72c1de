WITH arrays AS (
    SELECT endpoint, payload_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS records
    FROM catalog_payloads
    WHERE endpoint IN ('drugproduct', 'activeingredient')
), elements AS (
    SELECT endpoint, payload_id, unnest(range(len(records)))::INT AS position, unnest(records) AS record FROM arrays
)
SELECT endpoint, row_number() OVER (PARTITION BY endpoint ORDER BY payload_id, position) AS seq, payload_id, position,
    try_cast(record ->> 'drug_code' AS BIGINT) AS drug_code,
    record ->> 'drug_identification_number' AS drug_identification_number, record ->> 'company_name' AS company_name,
    record ->> 'class_name' AS class_name, record ->> 'brand_name' AS brand_name,
    record ->> 'ingredient_name' AS ingredient_name, record ->> 'strength' AS strength,
    record ->> 'strength_unit' AS strength_unit
FROM elements
