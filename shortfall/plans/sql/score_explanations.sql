SELECT din, row_number() OVER (PARTITION BY din ORDER BY abs(contribution) DESC, term)::INT AS position,
    term, input_value, contribution
FROM model_contributions
WHERE term != 'intercept'
QUALIFY position <= 3
