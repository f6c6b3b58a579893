-- Tree margin and score per clean payment.
SELECT transaction_id, margin, score FROM {{tree_scores}}
