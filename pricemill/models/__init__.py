"""Statistical models on the panel: forecasting, regression, clustering and nearest-neighbor search.

All work that scales with the data runs in Spark. Data collected to the driver is bounded by the number of
model parameters: a few centroids, or a square matrix with one row per division or calendar month.
"""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative algorithm does not converge within its iteration limit."""
