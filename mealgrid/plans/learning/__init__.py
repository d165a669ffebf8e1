"""Models trained on the source tables. Predictive models reserve a holdout set for evaluation."""
