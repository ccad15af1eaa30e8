-- uses: stream_apply_order_changes
SELECT * EXCLUDE (last_change_seq) FROM stream_apply_order_changes
