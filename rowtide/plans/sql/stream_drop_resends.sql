WITH changes AS (SELECT *, to_json(struct_pack(op, before_image, after_image, event_ms)) AS content FROM {{changes}})
SELECT seq, user_id, op, event_ms
FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM changes earlier
                  WHERE earlier.content = c.content AND earlier.seq < c.seq
                    AND epoch_us(c.arrived_at) - epoch_us(earlier.arrived_at) <= 600000000)
