"""Small NumPy kernels that run inside tasks on one bounded batch, block or image at a time."""
