WITH rule_set AS (SELECT change_id AS rule_key, * FROM rule_changes),
effective AS (
    FROM rule_changes WHERE change_kind IN ('delete', 'wipe') OR (
        change_kind = 'put' AND rule_id IS NOT NULL
        AND change_id IN (SELECT rule_key FROM {{rule_leaves}} WHERE is_valid)))
SELECT put.change_id, put.rule_id, put.priority, put.large_category, put.medium_category,
       put.changed_at AS valid_from, later.changed_at AS valid_to, later.change_kind AS ended_by
FROM effective put
LEFT JOIN effective later
    ON (later.changed_at, later.change_id) > (put.changed_at, put.change_id)
   AND (later.change_kind = 'wipe' OR later.rule_id = put.rule_id)
WHERE put.change_kind = 'put'
QUALIFY row_number() OVER (PARTITION BY put.change_id ORDER BY later.changed_at, later.change_id) = 1
