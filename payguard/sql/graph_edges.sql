-- One row per (relation, src, dst) with the number of payments; both
-- endpoints must be vertices of the relation's types.
WITH c AS {{clean_payments}},
v AS {{graph_vertices}},
e AS (
  SELECT 'transacts_with' AS relation, sender_account_id AS src, merchant_id AS dst, 'account' AS st, 'merchant' AS dt FROM c
  UNION ALL SELECT 'uses_device', sender_account_id, sender_device_id, 'account', 'device' FROM c
  UNION ALL SELECT 'shared_by', sender_device_id, sender_account_id, 'device', 'account' FROM c
  UNION ALL SELECT 'payshap_transfer', sender_account_id, receiver_account_id, 'account', 'account' FROM c WHERE payment_rail = 'PAYSHAP'
  UNION ALL SELECT 'eft_transfer', sender_account_id, receiver_account_id, 'account', 'account' FROM c WHERE payment_rail = 'EFT'
)
SELECT relation, src, dst, count(*) AS weight FROM e
WHERE EXISTS (SELECT 1 FROM v WHERE v.type = e.st AND v.id = e.src)
  AND EXISTS (SELECT 1 FROM v WHERE v.type = e.dt AND v.id = e.dst)
GROUP BY ALL
