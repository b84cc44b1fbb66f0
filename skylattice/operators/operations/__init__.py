"""Airline operations: punctuality, aircraft turnarounds, connections and itineraries."""
