-- The stored reports as typed rows, repeats included.
SELECT * FROM typed_versions WHERE update_id IS NULL
