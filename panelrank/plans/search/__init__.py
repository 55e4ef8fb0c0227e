"""Hotel search log pipelines: feature engineering, classification and result ranking."""
