SELECT recipe_id, count(DISTINCT v.session_id) AS sessions, count(DISTINCT s.session_id) AS saves,
       saves / sessions AS save_rate,
       abs(round((save_rate + 1.96 ** 2 / (2 * sessions)
                  - 1.96 * sqrt(save_rate * (1 - save_rate) / sessions + 1.96 ** 2 / (4 * sessions ** 2)))
                 / (1 + 1.96 ** 2 / sessions), 6)) AS least_save_rate
FROM viewed_recipes v
LEFT JOIN (SELECT * FROM event_fields WHERE event_type = 'save_recipe') s USING (recipe_id, session_id)
WHERE v.session_id IS NOT NULL
GROUP BY recipe_id
