"""Inputs and outputs: topic captures, trip tables and the model table."""
