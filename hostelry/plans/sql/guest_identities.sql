-- Accounts and addresses by everything that can be reached from them over rows that name both.
WITH RECURSIVE r AS (
  SELECT user_id AS account, email FROM user_profiles UNION SELECT user_id, email FROM complaints
  UNION SELECT guest_id, contact.email FROM guest_orders
), p AS (
  SELECT DISTINCT 'a' || account AS a,
         CASE WHEN regexp_full_match(trim(lower(email), E' \t\n\r'), '[^@]+@[^@]+') THEN 'e' || trim(lower(email), E' \t\n\r') END AS b FROM r
), n AS (
  SELECT a AS node FROM p WHERE a IS NOT NULL UNION SELECT b FROM p WHERE b IS NOT NULL
), link AS (
  SELECT a AS x, b AS y FROM p WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM p WHERE a IS NOT NULL AND b IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM n UNION SELECT reach.node, link.y FROM reach JOIN link ON link.x = reach.other
)
SELECT CASE WHEN node[1] = 'a' THEN 'account' ELSE 'email' END AS kind, node[2:] AS node, min(other)[2:] AS identity_id
FROM reach GROUP BY reach.node
