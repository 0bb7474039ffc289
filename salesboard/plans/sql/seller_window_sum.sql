-- Exact rounded sum per 30 s arrival window and seller.
SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start, seller_id,
       CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS window_total
FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
GROUP BY 1, 2
