WITH RECURSIVE
    moves AS (SELECT m.*, later.seq AS next_seq
              FROM {{id_changes}} m
              ASOF LEFT JOIN {{id_changes}} later ON m.new_id = later.old_id AND m.seq < later.seq),
    paths AS (
        SELECT seq, old_id, new_id, 1::BIGINT AS hops, next_seq FROM moves
        UNION ALL
        SELECT p.seq, p.old_id, m.new_id, hops + 1, m.next_seq FROM paths p JOIN moves m ON m.seq = p.next_seq)
SELECT seq, old_id AS old_user_id, new_id AS final_user_id, hops,
       old_id IN (SELECT user_id FROM enriched_user) AS old_in_target
FROM paths
WHERE next_seq IS NULL
