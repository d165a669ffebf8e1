-- Edits are counted as in fuzzy_city_match.sql.
WITH codes AS (
    SELECT upper(trim(state_name, ' ')) AS state, upper(trim(state_abbr, ' ')) AS code
    FROM us_cities WHERE state_abbr IS NOT NULL GROUP BY state, code
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, code) = 1
), respaced AS (
    SELECT customer_city, customer_state, addresses,
           trim(regexp_replace(customer_city, '[\s\p{Z}]+', ' ', 'g'), ' ') AS city,
           trim(regexp_replace(customer_state, '[\s\p{Z}]+', ' ', 'g'), ' ') AS state
    FROM fuzzy_city_match
), closest AS (
    SELECT customer_city, customer_state, city_id, city_name, state_abbr,
           CASE WHEN strlen(city || city_name) = length(city || city_name) THEN levenshtein(city, city_name)
           ELSE levenshtein(
               array_to_string([chr(1 + instr(city_name, c)::INTEGER) FOR c IN split(city, '') IF c <> ''], ''),
               array_to_string([chr(1 + instr(city_name, c)::INTEGER) FOR c IN split(city_name, '') IF c <> ''], ''))
           END::INTEGER AS edit_distance,
           concat_ws('+', CASE WHEN city <> customer_city OR state <> customer_state THEN 'spacing' END,
               CASE WHEN state <> state_abbr THEN 'state' END, CASE WHEN city <> city_name THEN 'spelling' END) AS repair
    FROM respaced
    LEFT JOIN codes USING (state)
    JOIN city_list ON state_abbr = coalesce(code, state) AND abs(length(city) - length(city_name)) <= 2
    WHERE edit_distance <= least(2, length(city) // 4)
    QUALIFY rank() OVER (PARTITION BY customer_city, customer_state ORDER BY edit_distance) = 1
), judged AS (
    SELECT customer_city, customer_state, addresses,
           CASE WHEN NOT (regexp_matches(city, '[\pL\pN]') AND regexp_matches(state, '[\pL\pN]')) THEN 'incomplete'
                WHEN count(city_id) = 0 THEN 'unknown' WHEN count(city_id) = 1 THEN 'repaired' ELSE 'ambiguous' END AS status
    FROM respaced LEFT JOIN closest USING (customer_city, customer_state)
    GROUP BY customer_city, customer_state, addresses, city, state
)
SELECT j.*, city_id, city_name, state_abbr, repair, edit_distance
FROM judged j
LEFT JOIN closest c ON c.customer_city = j.customer_city AND c.customer_state = j.customer_state AND status = 'repaired'
