SELECT DISTINCT seq, batch_id, product_id, type, quantity, reference_number, notes, created_by, received_at
FROM movement_requests ORDER BY seq
