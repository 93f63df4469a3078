"""Runnable queries and jobs: each takes a session and the folder holding the shop tables."""
