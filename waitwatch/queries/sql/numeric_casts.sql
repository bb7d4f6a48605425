SELECT * REPLACE (CASE WHEN regexp_full_match(month_year, '[0-9]{6}') THEN month_year::INT END AS month_year)
FROM $dated_totals
