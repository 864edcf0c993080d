"""Generic, skew-tolerant DataFrame operators with no trip- or weather-specific logic."""
