"""Machine learning models trained on sales data. Each holds out recent data so its output can be evaluated."""
