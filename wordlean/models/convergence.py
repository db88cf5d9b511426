"""Exception raised by iterative models that fail to converge."""


class ConvergenceError(RuntimeError):
    """Raised when a model does not meet its convergence criteria within the iteration limit."""
