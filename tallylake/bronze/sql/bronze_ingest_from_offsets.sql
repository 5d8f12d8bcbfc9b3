SELECT "partition", "offset", kafka_timestamp, transaction_id, account_id, amount
FROM {{message_records}}
JOIN (SELECT "partition", arg_max(next_offset, commit_id) AS next_offset
      FROM consumer_offsets WHERE group_id = 'bronze-loader' GROUP BY ALL) USING ("partition")
WHERE "offset" >= next_offset
