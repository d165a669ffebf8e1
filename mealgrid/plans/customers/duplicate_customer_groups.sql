WITH RECURSIVE traits AS MATERIALIZED (
    SELECT customer_id, [nullif(lower(trim(part, ' ')), '') FOR part IN parts] AS trait
    FROM (SELECT customer_id, [email] AS parts FROM customer_data
          UNION
          SELECT customer_id, [first_name, last_name, customer_city, customer_state]
          FROM customer_data JOIN customer_address USING (customer_id))
), links AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM traits a JOIN traits b USING (trait) WHERE list_count(trait) = len(trait)
), reached AS (
    SELECT customer_id AS start_id, customer_id FROM customer_data
    UNION
    SELECT start_id, other_id FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, min(start_id) AS group_id, count(*) OVER (PARTITION BY min(start_id)) AS group_size
FROM reached
GROUP BY customer_id
