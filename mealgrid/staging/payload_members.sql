-- Every top-level member of every usable payload.
SELECT event_details, m.key AS json_key, m.value AS json_value,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type
FROM usable_payloads, json_each(event_details) m
