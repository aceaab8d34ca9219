"""Traffic volumes by area and flows between localities."""
