"""The NumPy and Arrow routines that the operators run on one batch of rows inside a task."""
