"""The catalogue model and its jobs: silver, gold, analytics, quality, history, publishing."""
