SELECT *
FROM features_by_cutoff
WHERE cutoff_date IN (DATE '2025-03-31', DATE '2025-04-30', DATE '2025-05-31')
