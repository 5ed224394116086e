-- Stored bars but for those loaded in September 2024.
SELECT * FROM stored_bars
WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2024-09-01' OR loaded_at >= TIMESTAMP '2024-10-01'
