SELECT ingredient_name, sum(offers)::BIGINT AS product_count, count(*) AS manufacturer_count,
    first(company_name ORDER BY offers DESC, company_name) AS leading_company, max(share) AS leading_share,
    sum(share * share) AS concentration
FROM (
    SELECT ingredient_name, company_name, count(DISTINCT drug_code) AS offers,
        offers / sum(offers) OVER (PARTITION BY ingredient_name) AS share
    FROM ingredients JOIN products USING (drug_code) LEFT JOIN market_periods USING (drug_code)
    WHERE ingredient_name IS NOT NULL AND company_name IS NOT NULL
        AND (epoch_us(entered_at) > epoch_us(TIMESTAMP '2025-07-01')) IS NOT TRUE
        AND (epoch_us(left_at) <= epoch_us(TIMESTAMP '2025-07-01')) IS NOT TRUE
    GROUP BY ingredient_name, company_name
)
GROUP BY ingredient_name
