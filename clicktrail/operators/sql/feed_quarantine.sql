-- Rejected feed rows with their first failing reason.
SELECT feed_offset, received_at, reason FROM ({feed_parsed}) WHERE reason IS NOT NULL
