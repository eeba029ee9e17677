"""Models trained on ratings and tags. Predictive models are evaluated on held-out data."""
