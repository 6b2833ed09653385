"""Whole jobs built from the operators: the batch valuation job, sinks, catalog publishing,
reruns, merges and snapshot series."""
