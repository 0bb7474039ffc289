-- Stored seller totals without the audit column.
SELECT seller_id, total_amount, avg_performance FROM seller_totals
