WITH rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules)
SELECT rule_key AS rule_id, clause_kind, leaf_no, leaf_kind, field_name,
       unnest(coalesce(terms, [NULL])).text AS term_value,
       low.text AS range_from, high.text AS range_to
FROM {{rule_leaves}} WHERE is_valid AND leaf_no IS NOT NULL
