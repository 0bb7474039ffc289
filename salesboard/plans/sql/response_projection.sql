-- Stored seller totals as response records.
SELECT seller_id AS sellerId, coalesce(CAST(total_amount AS DOUBLE), 0.0) AS totalAmount,
       coalesce(CAST(avg_performance AS DOUBLE), 0.0) AS avgPerformance
FROM seller_totals
