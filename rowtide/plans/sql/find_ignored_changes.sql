WITH steps AS {{arrival_steps}}
SELECT s.seq, s.user_id, s.op, removal.seq AS deleted_by_seq, creation.seq AS next_insert_seq
FROM (SELECT * FROM steps WHERE outcome = 'ignored') s
ASOF LEFT JOIN (SELECT * FROM steps WHERE outcome = 'deleted') removal
    ON s.user_id = removal.user_id AND s.seq > removal.seq
ASOF LEFT JOIN (SELECT * FROM steps WHERE outcome = 'inserted') creation
    ON s.user_id = creation.user_id AND s.seq < creation.seq
