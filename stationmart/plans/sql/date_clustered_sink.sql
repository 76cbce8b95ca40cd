SELECT * FROM stored_facts
