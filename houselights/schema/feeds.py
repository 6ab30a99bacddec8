"""Schemas for the four feeds, which hold write requests not yet validated or applied.

A global sequence number, `seq`, is the sole ordering key across all four feeds. A redelivered row
is an exact duplicate with the same `seq`.
"""

FEED_SCHEMAS = {
    # Inserts for the six entity tables. `entity` is the target table; values are raw strings.
    "entity_feed": """
        seq bigint, sent_at timestamp, entity string,
        person_id bigint, event_id bigint, venue_id bigint, activity_id bigint,
        first_name string, surname1 string, surname2 string, email string, phone_number string,
        activity_name string, activity_type string,
        venue_name string, address string, city string, capacity string, rent string,
        features string,
        event_name string, event_date string, event_time string, ticket_price string,
        description string,
        stage_name string, bio string
    """,
    # `batch_id` identifies the multi-row insert that a booking or ticket request belongs to.
    "booking_feed": """
        seq bigint, batch_id bigint, sent_at timestamp,
        event_id bigint, person_id bigint, fee decimal(8,2)
    """,
    "attendance_feed": """
        seq bigint, batch_id bigint, sent_at timestamp,
        person_id bigint, event_id bigint, rating int
    """,
    # Deletes and updates. `kind` determines the key columns and which `new_` columns are used.
    "change_feed": """
        seq bigint, sent_at timestamp, kind string,
        person_id bigint, event_id bigint, venue_id bigint, activity_id bigint,
        new_person_id bigint, new_event_id bigint, new_venue_id bigint, new_activity_id bigint,
        new_date date, new_time string, new_capacity int, new_rating int
    """,
}

# Each link table has its own feed; all other tables share `entity_feed`.
LINK_FEEDS = {"booking": "booking_feed", "attendance": "attendance_feed"}

# The `kind` values for deletes and primary key updates, by table.
DELETE_KINDS = {
    "person": "delete_person",
    "artist": "delete_artist",
    "activity": "delete_activity",
    "venue": "delete_venue",
    "live_event": "delete_event",
}
REKEY_KINDS = {
    "person": "rekey_person",
    "activity": "rekey_activity",
    "venue": "rekey_venue",
    "live_event": "rekey_event",
}
