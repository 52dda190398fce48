SELECT *, try_cast(event_properties AS JSON) AS properties FROM (SELECT DISTINCT * FROM product_events)
