-- Latest target value per seller, as is, attached to every valid sale.
WITH latest AS (
  SELECT seller_id, arg_max({'t': monthly_target}, (arrival_ts, arrival_seq)).t AS monthly_target
  FROM target_changes GROUP BY seller_id
)
SELECT s.arrival_seq, s.seller_id, l.monthly_target, l.seller_id IS NOT NULL AS has_target
FROM sale_arrivals s LEFT JOIN latest l ON s.seller_id = l.seller_id
WHERE s.seller_id IS NOT NULL AND isfinite(s.sale_amount)
