"""Approximate analytics that accept a documented error in exchange for far less shuffling than exact queries."""
