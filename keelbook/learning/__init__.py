"""Models trained on the registry. Predictive models train only on data before a cutoff date."""
