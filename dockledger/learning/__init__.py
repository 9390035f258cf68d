"""Risk, forecasting, segmentation and anomaly models trained on deliveries and stock issues."""
