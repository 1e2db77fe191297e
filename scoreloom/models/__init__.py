"""Models trained on scores, votes and labels to segment customers and impute missing values."""
