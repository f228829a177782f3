"""Runnable jobs: each function takes a session and the folder holding the tables and returns a DataFrame."""
