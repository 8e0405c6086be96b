SELECT id AS outlet_id, latitude, longitude FROM outlets WHERE COLUMNS(['latitude', 'longitude']) IS NOT NULL
