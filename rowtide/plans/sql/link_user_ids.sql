WITH RECURSIVE
    links AS (SELECT unnest([old_id, new_id]) AS here, unnest([new_id, old_id]) AS there FROM {{id_changes}}),
    reachable AS (
        SELECT here AS user_id, here AS other FROM links
        UNION
        SELECT user_id, there FROM reachable JOIN links ON here = other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
