-- Last monthly target received per seller (a null seller id is a key too).
WITH l AS (SELECT seller_id, arg_max({'v': monthly_target, 't': arrival_ts}, (arrival_ts, arrival_seq)) AS s FROM target_changes GROUP BY seller_id)
SELECT seller_id, s.v AS monthly_target, s.t AS arrival_ts FROM l
