-- The sessions table the sessionize job writes (30-minute timeout).
SELECT * FROM ({sessionize})
