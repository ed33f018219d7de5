WITH mentions AS (SELECT user_id, seq FROM {{changes}} UNION ALL SELECT user_id, NULL FROM enriched_user),
     ids AS (
         SELECT user_id, bool_or(seq IS NULL) AS in_target, count(seq) AS changes,
                translate(rtrim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_id
         FROM mentions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, folded_id, count(*) OVER (PARTITION BY folded_id) AS spellings, in_target, changes
FROM ids
QUALIFY spellings > 1
