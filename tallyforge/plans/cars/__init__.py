"""Plans for the cars dataset: make name cleaning and price regression."""
