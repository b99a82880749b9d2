"""Review classifiers: feature extraction, distributed training and model persistence."""
