"""Batch jobs that backfill, repair and compact the data layers."""
