"""The results jobs: cleaning, the normalised model and the reports."""
