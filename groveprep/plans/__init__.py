"""End-to-end pipelines composed from the operators: depth, fusion and merged datasets."""
