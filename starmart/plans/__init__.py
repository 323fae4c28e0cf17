"""Domain plans composed from the generic operators: the energy star schema and the university directory."""
