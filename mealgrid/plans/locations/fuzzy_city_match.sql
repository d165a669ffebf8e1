-- DuckDB counts edits in bytes, so each character is first replaced by a single byte that stands for it.
WITH unknown AS (
    SELECT upper(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS state, count(*) AS addresses
    FROM address_cities WHERE city_id IS NULL AND city <> '' AND state <> '' GROUP BY ALL
), compared AS (
    SELECT city, state, city_id, upper(trim(city_name, ' ')) AS name,
           CASE WHEN strlen(city || name) = length(city || name) THEN levenshtein(city, name)
                ELSE levenshtein(
                    array_to_string([chr(1 + instr(name, c)::INTEGER) FOR c IN split(city, '') IF c <> ''], ''),
                    array_to_string([chr(1 + instr(name, c)::INTEGER) FOR c IN split(name, '') IF c <> ''], ''))
           END::INTEGER AS edits
    FROM unknown
    JOIN us_cities ON upper(trim(state_abbr, ' ')) = state AND abs(length(city) - length(trim(city_name, ' '))) <= 2
)
SELECT u.city AS customer_city, u.state AS customer_state, addresses, city_id, name AS city_name, edits AS edit_distance
FROM unknown u
LEFT JOIN compared c ON c.city = u.city AND c.state = u.state AND edits <= 2
QUALIFY row_number() OVER (PARTITION BY u.city, u.state ORDER BY edits, city_id) = 1
