"""Relational operators of the transit jobs, as DataFrame-to-DataFrame functions."""
