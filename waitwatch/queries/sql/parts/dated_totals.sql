SELECT * REPLACE (CASE WHEN regexp_full_match(event_year, '[0-9]{4}') THEN event_year::INT END AS event_year)
FROM central_results
