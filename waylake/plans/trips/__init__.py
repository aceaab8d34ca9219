"""Trip-level analysis: legs, stops, itineraries and deviations from the plan."""
