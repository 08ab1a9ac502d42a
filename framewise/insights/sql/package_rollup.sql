WITH {{ measured_lines }},
owned AS (
    SELECT *, string_split(if(contains(function_full, '::'), split_part(function_full, '::', 1),
                              '[other]'), '.') AS parts
    FROM measured
),
nodes AS (
    SELECT query_name, parts[1:node_depth] AS path, sum(cpu_time) AS cpu_time,
           count(DISTINCT [function_full]) AS n_functions
    FROM (SELECT *, unnest(range(len(parts) + 1)) AS node_depth FROM owned)
    GROUP BY ALL
)
SELECT n.query_name, array_to_string(n.path, '.') AS node, len(n.path)::INT AS node_depth,
       n.cpu_time, n.n_functions, n.cpu_time / nullif(parent.cpu_time, 0) AS parent_share
FROM nodes n JOIN nodes parent
  ON n.query_name = parent.query_name AND array_pop_back(n.path) = parent.path
WHERE len(n.path) > 0
