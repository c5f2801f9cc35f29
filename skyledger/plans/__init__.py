"""End-to-end logbook jobs composed from the operators."""
