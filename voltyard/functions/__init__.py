"""Column expressions for time arithmetic, labels, numeric helpers and standard physical curves."""
