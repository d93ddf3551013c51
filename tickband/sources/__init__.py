"""Readers for the three stores of the signal job: ticks, history and documents."""
