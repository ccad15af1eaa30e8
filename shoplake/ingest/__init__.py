"""Full and incremental ingestion from the shop database into the raw layer, with validation."""
