"""Models trained on reviews: text sentiment, latent factors, biases and preference segments."""
