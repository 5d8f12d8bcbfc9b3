-- Each message with all ten record fields, as Bronze would hold them.
SELECT *, labelled AS is_fraud, body ->> '$.device_id' AS device_id,
       CASE WHEN NOT list_has_any(json_type(body, '$.location.*'), ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'])
            THEN MAP {'lat': (body ->> '$.location.lat')::DOUBLE,
                      'lon': (body ->> '$.location.lon')::DOUBLE} END AS location
FROM {{message_records}}
