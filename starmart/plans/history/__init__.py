"""Daily SCD Type 2 customer history, rebuilt from the customer change feed."""
