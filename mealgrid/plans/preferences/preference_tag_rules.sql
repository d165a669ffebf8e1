WITH sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM customer_tags)
SELECT a.tag AS if_tag, b.tag AS then_tag, count(*) AS customers, count(*) / a.n AS confidence,
       count(*) / a.n * (SELECT count(DISTINCT customer_id) FROM customer_tags) / b.n AS lift
FROM sized a
JOIN sized b ON a.customer_id = b.customer_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
