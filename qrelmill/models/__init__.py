"""Models trained on votes, labels and search behaviour. Each returns its predictions as a DataFrame."""
