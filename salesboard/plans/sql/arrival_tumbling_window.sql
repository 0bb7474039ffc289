-- Epoch-aligned 30 second window of every landed sale.
SELECT arrival_seq,
       make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start,
       make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000) + 30000000) AS window_end
FROM sale_arrivals
