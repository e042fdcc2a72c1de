-- Every spelling of a drug identification number, with its plain form.
SELECT spelling, CAST(try_cast(number AS BIGINT) AS VARCHAR) AS din
FROM (
    SELECT spelling, try_cast(trim(spelling, ' ') AS DECIMAL(38, 19)) AS number
    FROM (
        SELECT din AS spelling FROM reports
        UNION SELECT din FROM report_updates
        UNION SELECT drug_identification_number FROM products
    )
    WHERE regexp_full_match(spelling, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
WHERE number = floor(number)
