"""Operational reports on the data received from the API and how the pipeline processed it."""
