-- Streaming the records must end in the same master as merging them at once.
FROM {{upsert_master}}
