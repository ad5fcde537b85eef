-- The judged lines of loads that some catalog row calls active.
SELECT * FROM judged_lines WHERE load_id IN (SELECT load_id FROM loads WHERE estado = 1)
