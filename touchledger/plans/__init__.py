"""Query plans that compose operators into the base tables and the visit mart."""
