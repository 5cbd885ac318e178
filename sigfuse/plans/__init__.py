"""Batch jobs built from the operators: the fusion pipeline, reports and deliveries."""
