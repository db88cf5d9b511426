"""Reports on words, phrases, topics and trends, built from the operators."""
