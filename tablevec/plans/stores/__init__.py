"""Store segmentation, similarity and forecasting jobs."""
