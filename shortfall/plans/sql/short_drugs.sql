-- The drugs in shortage at the default moment.
SELECT DISTINCT din FROM spells WHERE start_time <= '2025-07-01' AND (end_time IS NULL OR end_time > '2025-07-01')
