SELECT * FROM first_delivery WHERE dt IN (SELECT dt FROM stored_facts)
