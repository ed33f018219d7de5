-- The change log played against the user table in arrival order.
WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY seq) AS place FROM {{changes}})
SELECT * FROM {{steps}}
