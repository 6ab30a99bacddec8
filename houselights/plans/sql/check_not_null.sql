WITH required(entity, column_name) AS (
    VALUES ('phone', 'phone_number'), ('venue', 'capacity'), ('venue', 'rent'),
           ('live_event', 'event_date'), ('live_event', 'event_time'),
           ('live_event', 'ticket_price')
)
SELECT DISTINCT seq, column_name, entity
FROM entity_feed UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (phone_number, capacity, rent, event_date, event_time, ticket_price)
)
SEMI JOIN required USING (entity, column_name)
WHERE cell IS NULL
