"""Reusable operators: checks, day selection, ordered sequences, sketches and graph reachability."""
