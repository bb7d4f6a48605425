SELECT *, $score AS score FROM central_results
