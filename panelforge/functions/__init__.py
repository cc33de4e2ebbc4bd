"""Native Spark column expressions for numbers, names, CSV fields and month bitsets."""
