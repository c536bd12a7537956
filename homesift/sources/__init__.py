"""I/O for inputs, outputs and intermediate results."""
