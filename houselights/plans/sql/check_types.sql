WITH cells AS (
    UNPIVOT (
        SELECT DISTINCT * EXCLUDE (sent_at, entity, person_id, event_id, venue_id, activity_id)
        FROM entity_feed
    ) ON COLUMNS(* EXCLUDE (seq)) INTO NAME column_name VALUE cell
),
declared(column_name, rule, width) AS (
    VALUES ('first_name', 'length', 40), ('surname1', 'length', 40), ('surname2', 'length', 40),
           ('email', 'length', 50), ('phone_number', 'length', 9),
           ('activity_name', 'length', 80), ('activity_type', 'length', 40),
           ('venue_name', 'length', 40), ('address', 'length', 50), ('city', 'length', 30),
           ('capacity', 'integer', NULL), ('rent', 'decimal', 8), ('features', 'length', 100),
           ('event_name', 'length', 80), ('event_date', 'date', NULL), ('event_time', 'time', NULL),
           ('ticket_price', 'decimal', 6), ('description', 'length', 100),
           ('stage_name', 'length', 30), ('bio', 'length', 100)
)
SELECT seq, column_name, rule
FROM cells
JOIN declared USING (column_name)
WHERE NOT CASE rule
    WHEN 'length' THEN length(cell) <= width
    WHEN 'integer' THEN regexp_full_match(cell, '-?[0-9]+')
        AND try_cast(cell AS INTEGER) IS NOT NULL
    WHEN 'decimal' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
        AND coalesce(abs(try_cast(cell AS DECIMAL(30, 2))) < 10 ** (width - 2), false)
    WHEN 'date' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL
    WHEN 'time' THEN regexp_full_match(cell, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
END
