"""Runnable jobs: each reads the tables of one folder and returns its result DataFrame."""
