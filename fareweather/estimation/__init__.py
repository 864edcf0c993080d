"""Statistical models of trip duration and demand, for analyses beyond simple comparisons."""
