SELECT * EXCLUDE (agency, traveller) FROM trips
