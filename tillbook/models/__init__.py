"""Machine learning models. Each is trained with Spark and then applied as a plain column expression or join."""
