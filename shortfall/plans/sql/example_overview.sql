WITH shown AS (
    SELECT * FROM scored_drugs
    WHERE regexp_matches(brand_name, 'éth|ine|ol|forte', 'i')
        AND atc_description = 'LEBMIVIN RECEPTOR BLOCKERS' AND risk_percent >= 20
)
SELECT 0 AS position, count(*) AS drugs_shown, avg(risk_percent) AS average_risk,
    coalesce(printf('%.1f%%', round_even(sum(risk_tenths) / count(*), 0) / 10), '—') AS average_text,
    count(*) FILTER (risk_percent > 70) AS high_risk
FROM shown
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY risk_score DESC, din)::INT AS position, din, brand_name, risk_percent
FROM shown
QUALIFY position <= 15
