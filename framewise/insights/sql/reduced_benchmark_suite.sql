WITH RECURSIVE {{ measured_lines }},
queries AS (
    SELECT query_name, sum(cpu_time) AS whole, whole / count(DISTINCT (test_id, iteration)) AS cost
    FROM measured
    GROUP BY query_name
    HAVING whole > 0
),
hot AS (
    SELECT query_name, cost, function_full
    FROM measured JOIN queries USING (query_name)
    WHERE function_full IS NOT NULL
    GROUP BY query_name, cost, whole, function_full
    HAVING round(sum(cpu_time) / whole, 9) > 0.01
),
picks (pick_no, query_name, cost, n_new, covered) AS (
    SELECT 0, NULL::VARCHAR, NULL::DOUBLE, 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT pick_no + 1, hot.query_name, hot.cost, count(*), covered || list(function_full)
        FROM picks JOIN hot ON NOT list_contains(covered, function_full)
        GROUP BY pick_no, covered, hot.query_name, hot.cost
        ORDER BY round(hot.cost / count(*), 9), hot.query_name
        LIMIT 1
    )
)
SELECT pick_no, query_name, cost, n_new,
       len(covered) / (SELECT count(DISTINCT function_full) FROM hot) AS coverage
FROM picks
WHERE pick_no > 0
