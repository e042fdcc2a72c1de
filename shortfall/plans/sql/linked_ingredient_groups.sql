-- The lowest name spreads along the links until no name's label falls any further.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.ingredient_name AS name, b.ingredient_name AS neighbour
    FROM ingredients a JOIN ingredients b USING (drug_code)
    WHERE a.ingredient_name != b.ingredient_name
), labelled(ingredient_name, group_name) USING KEY (ingredient_name) AS (
    SELECT DISTINCT ingredient_name, ingredient_name FROM ingredients WHERE ingredient_name IS NOT NULL
    UNION ALL
    SELECT neighbour, min(changed.group_name)
    FROM labelled changed
    JOIN links ON name = changed.ingredient_name
    JOIN recurring.labelled known ON known.ingredient_name = neighbour AND changed.group_name < known.group_name
    GROUP BY neighbour
), sizes AS (
    SELECT group_name, count(DISTINCT ingredient_name) AS group_ingredients, count(DISTINCT drug_code) AS group_products
    FROM labelled JOIN ingredients USING (ingredient_name)
    GROUP BY group_name
)
SELECT ingredient_name, group_name, group_ingredients, group_products FROM labelled JOIN sizes USING (group_name)
