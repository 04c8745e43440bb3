"""Historical analysis of individual rovers and the fleet."""
