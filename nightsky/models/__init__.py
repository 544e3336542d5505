"""Models trained on the catalog and persisted so that later nights can be scored without retraining."""
