"""Rating prediction and recommendation using user-based collaborative filtering and matrix factorization."""
