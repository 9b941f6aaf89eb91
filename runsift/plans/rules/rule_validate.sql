-- Leaves out the reason, whose wording is free.
WITH rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules)
SELECT DISTINCT rule_key AS rule_id, is_valid FROM {{rule_leaves}}
