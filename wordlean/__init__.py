"""Word-level sentiment polarity statistics for labelled tweets."""

__version__ = "0.1.0"
