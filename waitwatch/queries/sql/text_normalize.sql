SELECT * FROM $impact_requests
