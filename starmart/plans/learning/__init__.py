"""Models trained on sales data: revenue forecast, customer segmentation and cancellation risk."""
