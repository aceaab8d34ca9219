"""Build, refresh and query the gazetteer of localities."""
