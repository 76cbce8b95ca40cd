SELECT * FROM first_delivery WHERE dt = (SELECT min(dt) FROM observations)
