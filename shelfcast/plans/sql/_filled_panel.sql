-- The panel without repeats, and with ordinary days named.
SELECT DISTINCT * REPLACE (
    coalesce(event_name_1, 'no_event') AS event_name_1,
    coalesce(event_type_1, 'no_event') AS event_type_1,
    coalesce(event_name_2, 'no_event') AS event_name_2,
    coalesce(event_type_2, 'no_event') AS event_type_2)
FROM demand_panel
