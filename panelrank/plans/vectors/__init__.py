"""Jobs on tables of labelled feature vectors, such as embeddings."""
