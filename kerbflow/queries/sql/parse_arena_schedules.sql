SELECT * EXCLUDE (feed, home_venue) FROM listed_home_games WHERE feed = 'arena'
