-- Velocity rules fired, in fixed order.
SELECT transaction_id, len(r) > 0 AS high_velocity, r AS reasons FROM (
  SELECT transaction_id, list_filter([
    CASE WHEN tx_count_5min >= 5 THEN 'count_5min' END,
    CASE WHEN tx_count_1hr >= 20 THEN 'count_1hr' END,
    CASE WHEN amount_sum_1hr >= 50000 THEN 'amount_1hr' END], lambda x: x IS NOT NULL) AS r
  FROM {{prior_velocity}})
