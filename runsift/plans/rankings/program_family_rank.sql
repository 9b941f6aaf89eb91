WITH RECURSIVE links AS (
    SELECT DISTINCT run_file, min(run_file) OVER (PARTITION BY run_title) AS hub FROM run_logs
    WHERE run_file <> '' AND run_title <> ''),
edges(a, b) AS (FROM links UNION SELECT hub, run_file FROM links),
reach(origin, run_file) AS (
    SELECT DISTINCT run_file, run_file FROM run_logs WHERE run_file <> ''
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = run_file WHERE origin < b),
files AS (
    SELECT run_file, count(*) AS doc_count, family_file
    FROM run_logs JOIN (SELECT run_file, min(origin) AS family_file FROM reach GROUP BY ALL)
        USING (run_file)
    GROUP BY ALL)
FROM files JOIN (
    SELECT family_file, count(*) AS family_size, sum(doc_count)::BIGINT AS family_count,
           row_number() OVER (ORDER BY sum(doc_count) DESC, family_file) AS family_rank
    FROM files GROUP BY family_file) USING (family_file)
