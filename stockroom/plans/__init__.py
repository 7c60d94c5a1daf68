"""Runnable jobs: each reads the tables under a location and runs one operator."""
