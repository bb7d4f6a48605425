-- DuckDB maps one character to one character, so the sharp s is spelled out first.
SELECT DISTINCT request_id, upper(replace(state_name, 'ß', 'ss')) AS action_state, coalesce(check_list, []) AS actors
FROM dashboard_requests WHERE route = '/homeresults'
