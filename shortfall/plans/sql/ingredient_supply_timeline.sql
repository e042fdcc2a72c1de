WITH offers AS (
    SELECT DISTINCT ingredient_name, company_name,
        coalesce(epoch_us(entered_at), -9223372036854775807) AS entered, epoch_us(left_at) AS departed
    FROM ingredients LEFT JOIN products USING (drug_code) LEFT JOIN market_periods USING (drug_code)
    WHERE ingredient_name IS NOT NULL
), instants AS (
    SELECT DISTINCT ingredient_name, unnest([-9223372036854775807, entered, departed]) AS micros FROM offers
), changes AS (
    SELECT ingredient_name, micros,
        count(DISTINCT company_name) FILTER (entered <= micros AND (departed <= micros) IS NOT TRUE) AS makers
    FROM instants JOIN offers USING (ingredient_name)
    WHERE micros IS NOT NULL
    GROUP BY ingredient_name, micros
    QUALIFY makers IS DISTINCT FROM lag(makers) OVER (PARTITION BY ingredient_name ORDER BY micros)
)
SELECT ingredient_name, row_number() OVER in_time::INT AS stretch_no,
    make_timestamp(nullif(micros, -9223372036854775807)) AS valid_from,
    make_timestamp(lead(micros) OVER in_time) AS valid_to, makers AS manufacturer_count
FROM changes
WINDOW in_time AS (PARTITION BY ingredient_name ORDER BY micros)
