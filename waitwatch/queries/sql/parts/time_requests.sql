SELECT * FROM request_log WHERE contains(url, '/api/processingtime/')
