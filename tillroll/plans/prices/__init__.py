"""Price statistics and models beyond simple averages."""
