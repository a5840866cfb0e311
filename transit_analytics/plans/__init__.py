"""End-to-end plans composed from the operators, and the named jobs over a table folder."""
