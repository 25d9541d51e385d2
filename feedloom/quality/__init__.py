"""Data quality profiles of the feeds and audits of how the cleaning rules would affect them."""
