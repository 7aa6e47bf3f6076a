"""Runnable jobs: each takes a session and the folder holding the tables and
returns the job's result as a DataFrame (writing tables where the job does)."""
