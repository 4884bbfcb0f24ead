"""MLlib training, model bundles and scoring."""
