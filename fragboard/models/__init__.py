"""Models fitted to the match log: ratings, strengths, forecasts, play styles and anomalies."""
