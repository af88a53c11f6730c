SELECT unnest([DATE '2025-07-01', DATE '2025-08-01', DATE '2025-09-01', DATE '2025-10-01']) AS month
