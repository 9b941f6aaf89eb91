-- The rows of raw_texts with "object": their "doc" if that is one strict JSON object, else null.
WITH parsed AS (
    SELECT *, row_number() OVER () AS text_no,
           CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN doc::JSON END AS object
    FROM raw_texts),
repeated AS (
    SELECT DISTINCT text_no FROM parsed, json_tree(object) node
    GROUP BY text_no, node.parent, node.key HAVING count(*) > 1)
SELECT * REPLACE (CASE WHEN text_no NOT IN (FROM repeated) THEN object END AS object) FROM parsed
