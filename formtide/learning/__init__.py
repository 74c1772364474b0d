"""Machine learning jobs. Fitted models are saved under ``out_dir`` for scoring new data."""
