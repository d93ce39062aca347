-- Device and traffic source of each 30-minute session's first row.
SELECT session_id, device, traffic_source FROM ({sessionize})
