SELECT city_id, a.miles AS chicago_distance_miles, b.miles AS gary_distance_miles,
       CASE sign(a.miles - b.miles) WHEN -1 THEN a.hub WHEN 1 THEN b.hub WHEN 0 THEN 'EITHER' END AS closer_hub
FROM hub_distances a
JOIN hub_distances b USING (city_id)
WHERE a.hub = 'CHICAGO' AND b.hub = 'GARY'
