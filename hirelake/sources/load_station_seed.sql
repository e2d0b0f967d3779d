SELECT station_name, borough FROM station_boroughs
