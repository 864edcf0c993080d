"""Descriptive reports on trips and weather: dashboard charts and their underlying tables."""
