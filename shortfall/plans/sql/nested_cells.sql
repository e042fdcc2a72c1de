-- Every nested cell that is a well-formed Python literal, as JSON.
SELECT cell, CASE WHEN json_valid(as_json) THEN as_json END AS entries
FROM (
    SELECT cell,
        array_to_string(list_transform(
            regexp_extract_all(cell, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z]+|.$$),
            lambda token: CASE
                WHEN token IN ('None', 'True', 'False') THEN 'null'
                WHEN token IN ('null', 'true', 'false') THEN 'not Python'
                WHEN length(token) > 1 AND token[1] IN ('"', $$'$$) THEN '"' || array_to_string(list_transform(
                    regexp_extract_all(token[2:-2], '(?s)\\.|.'),
                    lambda c: CASE c WHEN $$\'$$ THEN $$'$$ WHEN '"' THEN '\"' WHEN '\x' THEN '\u00' ELSE c END
                ), '') || '"'
                ELSE token
            END
        ), '') AS as_json
    FROM (SELECT type AS cell FROM reports UNION SELECT shortage_reason FROM reports)
)
