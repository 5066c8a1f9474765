"""Traffic, revenue and advertising reports over the visit mart."""
