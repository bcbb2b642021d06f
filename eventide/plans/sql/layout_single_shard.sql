SELECT seq, order_id, 0 AS shard FROM third_party_payments
