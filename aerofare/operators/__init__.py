"""DataFrame-to-DataFrame operators over bronze or silver itineraries."""
