"""Stored routes, and the progress events and road network derived from them."""
