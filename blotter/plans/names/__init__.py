"""Entity resolution for state and district names, since the source tables have no IDs."""
