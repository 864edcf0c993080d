"""Data sources and storage: raw inputs, warehouse tables and scratch space."""
