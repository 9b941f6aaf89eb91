-- The leaves of each rule in rule_set. A rule without leaves has one row without leaf_no.
WITH raw_texts AS (SELECT rule_key, rule_query AS doc FROM rule_set),
queries AS MATERIALIZED (
    SELECT rule_key, object, coalesce(json_keys(object) = ['bool'], false) AS is_bool
    FROM {{strict_objects}}),
lists AS (
    SELECT rule_key, 'must' AS clause_kind, [object] AS clauses FROM queries WHERE NOT is_bool
    UNION ALL
    SELECT rule_key, 'must', json_extract(object, '$.bool.must[*]') FROM queries WHERE is_bool
    UNION ALL
    SELECT rule_key, 'must_not', json_extract(object, '$.bool.must_not[*]') FROM queries
    WHERE is_bool),
leaves AS MATERIALIZED (
    SELECT *, json_keys(clause)[1] AS leaf_kind, json_extract(clause, '$.*')[1] AS body,
           json_keys(body)[1] AS field_name, json_extract(body, '$.*')[1] AS argument
    FROM (SELECT rule_key, clause_kind, unnest(clauses) AS clause,
                 generate_subscripts(clauses, 1)::INTEGER AS leaf_no FROM lists)),
raw_values AS (
    SELECT rule_key, clause_kind, leaf_no, field_name, operand.value,
           if(leaf_kind = 'terms', 'term', operand.key) AS role
    FROM leaves, json_each(argument) operand
    WHERE leaf_kind = 'terms' OR operand.type <> 'NULL'),
operands AS (
    SELECT rule_key, clause_kind, leaf_no, count(*) = count(text) AS converts,
           list(DISTINCT {'text': text, 'number': number}) FILTER (role = 'term') AS terms,
           max({'text': text, 'number': number}) FILTER (role = 'from') AS low,
           max({'text': text, 'number': number}) FILTER (role = 'to') AS high
    FROM {{typed_values}} GROUP BY rule_key, clause_kind, leaf_no),
checked AS (
    SELECT *, coalesce(len(json_keys(clause)) = 1 AND json_type(body) = 'OBJECT' AND CASE
        WHEN leaf_kind = 'match_all' THEN field_name IS NULL
        WHEN len(json_keys(body)) <> 1 OR NOT converts OR field_name NOT IN (
            'run_title', 'run_file', '_datetime', 'stored_time', '@timestamp', 'run_sec',
            'large_category', 'medium_category') THEN false
        WHEN leaf_kind = 'terms' THEN json_type(argument) = 'ARRAY'
        WHEN leaf_kind = 'range'
            THEN json_type(argument) = 'OBJECT' AND json_keys(argument) <@ ['from', 'to']
        END, false) AS leaf_is_valid
    FROM leaves LEFT JOIN operands USING (rule_key, clause_kind, leaf_no))
SELECT rule_key, clause_kind, leaf_no, leaf_kind, field_name, terms, low, high,
       bool_and(leaf_is_valid IS NOT false) OVER (PARTITION BY rule_key) AND (NOT is_bool OR (
           json_type(object, '$.bool') = 'OBJECT'
           AND json_keys(object, '$.bool') <@ ['must', 'must_not']
           AND coalesce(json_type(object, '$.bool.must'), 'ARRAY') = 'ARRAY'
           AND coalesce(json_type(object, '$.bool.must_not'), 'ARRAY') = 'ARRAY')) AS is_valid
FROM queries LEFT JOIN checked USING (rule_key)
