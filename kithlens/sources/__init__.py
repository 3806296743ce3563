"""Readers and writers for the social network's raw files, typed tables and text reports."""
