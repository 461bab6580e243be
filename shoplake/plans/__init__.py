"""Plans: compositions of sources, operators and stored tables into runnable jobs."""
