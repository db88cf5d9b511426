"""Classification, clustering, topic and word embedding models trained on tweets."""
