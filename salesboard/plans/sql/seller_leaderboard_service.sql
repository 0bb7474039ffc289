-- All stored seller totals, highest first, with positions.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, seller_id COLLATE "C") AS INTEGER) AS position,
       seller_id AS sellerId, coalesce(CAST(total_amount AS DOUBLE), 0.0) AS totalAmount,
       coalesce(CAST(avg_performance AS DOUBLE), 0.0) AS avgPerformance
FROM seller_totals
